-- uses: stg_instagram_media, stg_instagram_insights
SELECT m.content_id, m.account_name, m.published_at, m.content_source, m.content_format
FROM stg_instagram_media m
WHERE NOT EXISTS (SELECT 1 FROM stg_instagram_insights i WHERE i.content_id = m.content_id)
