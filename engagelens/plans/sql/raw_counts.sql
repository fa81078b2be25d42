-- uses:
SELECT 'instagram_media' AS table_name, count(*) AS row_count, 1 AS pos FROM instagram_media
UNION ALL SELECT 'instagram_media_insights', count(*), 2 FROM instagram_media_insights
UNION ALL SELECT 'instagram_comments', count(*), 3 FROM instagram_comments
UNION ALL SELECT 'tiktok_posts', count(*), 4 FROM tiktok_posts
UNION ALL SELECT 'tiktok_comments', count(*), 5 FROM tiktok_comments
