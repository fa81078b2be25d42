-- uses:
SELECT 'instagram_media' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE nullif(trim(id, ' '), '') IS NULL) AS blank_rows, 'critical' AS severity FROM instagram_media
UNION ALL SELECT 'instagram_media_insights', 'id', count(*) FILTER (WHERE nullif(trim(id, ' '), '') IS NULL), 'critical' FROM instagram_media_insights
UNION ALL SELECT 'instagram_comments', 'comment_id', count(*) FILTER (WHERE nullif(trim(comment_id, ' '), '') IS NULL), 'critical' FROM instagram_comments
UNION ALL SELECT 'instagram_comments', 'post_id', count(*) FILTER (WHERE nullif(trim(post_id, ' '), '') IS NULL), 'critical' FROM instagram_comments
UNION ALL SELECT 'tiktok_posts', 'item_id', count(*) FILTER (WHERE nullif(trim(item_id, ' '), '') IS NULL), 'critical' FROM tiktok_posts
UNION ALL SELECT 'tiktok_comments', 'comment_id', count(*) FILTER (WHERE nullif(trim(comment_id, ' '), '') IS NULL), 'critical' FROM tiktok_comments
UNION ALL SELECT 'tiktok_comments', 'post_id', count(*) FILTER (WHERE nullif(trim(post_id, ' '), '') IS NULL), 'critical' FROM tiktok_comments
