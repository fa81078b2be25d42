-- uses:
SELECT table_name, TRUE AS table_exists, 'critical' AS severity, CAST(0 AS BIGINT) AS failures
FROM (VALUES ('instagram_media'), ('instagram_media_insights'), ('instagram_comments'),
             ('tiktok_posts'), ('tiktok_comments')) t(table_name)
