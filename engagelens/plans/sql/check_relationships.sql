-- uses: stg_instagram_media, stg_instagram_insights, stg_instagram_comments, stg_tiktok_posts, stg_tiktok_comments
SELECT 'stg_instagram_insights' AS model, 'content_id' AS column_name, 'stg_instagram_media' AS parent_model,
       (SELECT count(*) FROM stg_instagram_insights c WHERE c.content_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_instagram_media p WHERE p.content_id = c.content_id)) AS failures
UNION ALL SELECT 'stg_instagram_comments', 'content_id', 'stg_instagram_media',
       (SELECT count(*) FROM stg_instagram_comments c WHERE c.content_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_instagram_media p WHERE p.content_id = c.content_id))
UNION ALL SELECT 'stg_tiktok_comments', 'content_id', 'stg_tiktok_posts',
       (SELECT count(*) FROM stg_tiktok_comments c WHERE c.content_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_tiktok_posts p WHERE p.content_id = c.content_id))
