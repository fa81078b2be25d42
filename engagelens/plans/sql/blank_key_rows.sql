-- uses:
SELECT 'instagram_media' AS table_name, 'id' AS column_name, id AS value FROM instagram_media WHERE nullif(trim(id, ' '), '') IS NULL
UNION ALL SELECT 'instagram_media_insights', 'id', id FROM instagram_media_insights WHERE nullif(trim(id, ' '), '') IS NULL
UNION ALL SELECT 'instagram_comments', 'comment_id', comment_id FROM instagram_comments WHERE nullif(trim(comment_id, ' '), '') IS NULL
UNION ALL SELECT 'instagram_comments', 'post_id', post_id FROM instagram_comments WHERE nullif(trim(post_id, ' '), '') IS NULL
UNION ALL SELECT 'tiktok_posts', 'item_id', item_id FROM tiktok_posts WHERE nullif(trim(item_id, ' '), '') IS NULL
UNION ALL SELECT 'tiktok_comments', 'comment_id', comment_id FROM tiktok_comments WHERE nullif(trim(comment_id, ' '), '') IS NULL
UNION ALL SELECT 'tiktok_comments', 'post_id', post_id FROM tiktok_comments WHERE nullif(trim(post_id, ' '), '') IS NULL
