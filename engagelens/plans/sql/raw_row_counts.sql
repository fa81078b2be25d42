-- uses:
SELECT 'instagram_media' AS table_name, count(*) AS rows, count(*) FILTER (WHERE nullif(trim(id, ' '), '') IS NULL) AS blank_key_rows FROM instagram_media
UNION ALL SELECT 'instagram_media_insights', count(*), count(*) FILTER (WHERE nullif(trim(id, ' '), '') IS NULL) FROM instagram_media_insights
UNION ALL SELECT 'instagram_comments', count(*), count(*) FILTER (WHERE nullif(trim(comment_id, ' '), '') IS NULL) FROM instagram_comments
UNION ALL SELECT 'tiktok_posts', count(*), count(*) FILTER (WHERE nullif(trim(item_id, ' '), '') IS NULL) FROM tiktok_posts
UNION ALL SELECT 'tiktok_comments', count(*), count(*) FILTER (WHERE nullif(trim(comment_id, ' '), '') IS NULL) FROM tiktok_comments
