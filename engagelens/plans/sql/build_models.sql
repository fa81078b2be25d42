-- uses: stg_instagram_media, stg_instagram_insights, stg_instagram_comments, stg_tiktok_posts, stg_tiktok_comments, int_instagram_metrics, int_tiktok_metrics, int_content_unified, int_comments_unified, mart_content_performance, mart_comment_sentiment, mart_content_with_sentiment
SELECT 'staging' AS layer, 'stg_instagram_media' AS model, count(*) AS row_count FROM stg_instagram_media
UNION ALL SELECT 'staging', 'stg_instagram_insights', count(*) FROM stg_instagram_insights
UNION ALL SELECT 'staging', 'stg_instagram_comments', count(*) FROM stg_instagram_comments
UNION ALL SELECT 'staging', 'stg_tiktok_posts', count(*) FROM stg_tiktok_posts
UNION ALL SELECT 'staging', 'stg_tiktok_comments', count(*) FROM stg_tiktok_comments
UNION ALL SELECT 'intermediate', 'int_instagram_metrics', count(*) FROM int_instagram_metrics
UNION ALL SELECT 'intermediate', 'int_tiktok_metrics', count(*) FROM int_tiktok_metrics
UNION ALL SELECT 'intermediate', 'int_content_unified', count(*) FROM int_content_unified
UNION ALL SELECT 'intermediate', 'int_comments_unified', count(*) FROM int_comments_unified
UNION ALL SELECT 'marts', 'mart_content_performance', count(*) FROM mart_content_performance
UNION ALL SELECT 'marts', 'mart_comment_sentiment', count(*) FROM mart_comment_sentiment
UNION ALL SELECT 'marts', 'mart_content_with_sentiment', count(*) FROM mart_content_with_sentiment
