-- uses: build_models
SELECT 'raw' AS layer, 'instagram_media' AS name, 'table' AS materialization, count(*) AS row_count FROM instagram_media
UNION ALL SELECT 'raw', 'instagram_media_insights', 'table', count(*) FROM instagram_media_insights
UNION ALL SELECT 'raw', 'instagram_comments', 'table', count(*) FROM instagram_comments
UNION ALL SELECT 'raw', 'tiktok_posts', 'table', count(*) FROM tiktok_posts
UNION ALL SELECT 'raw', 'tiktok_comments', 'table', count(*) FROM tiktok_comments
UNION ALL SELECT layer, model, CASE WHEN layer = 'marts' THEN 'table' ELSE 'view' END, row_count FROM build_models
