-- uses: stg_instagram_media, stg_instagram_insights, stg_instagram_comments, stg_tiktok_posts, stg_tiktok_comments, int_instagram_metrics, int_tiktok_metrics, int_content_unified, int_comments_unified, mart_content_performance, mart_comment_sentiment, mart_content_with_sentiment
SELECT 'stg_instagram_media' AS model, 'platform' AS column_name, count(*) FILTER (WHERE platform IS NULL) AS failures FROM stg_instagram_media
UNION ALL SELECT 'stg_instagram_media', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM stg_instagram_media
UNION ALL SELECT 'stg_instagram_media', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM stg_instagram_media
UNION ALL SELECT 'stg_instagram_media', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM stg_instagram_media
UNION ALL SELECT 'stg_instagram_insights', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM stg_instagram_insights
UNION ALL SELECT 'stg_instagram_insights', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM stg_instagram_insights
UNION ALL SELECT 'stg_instagram_comments', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM stg_instagram_comments
UNION ALL SELECT 'stg_instagram_comments', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM stg_instagram_comments
UNION ALL SELECT 'stg_instagram_comments', 'comment_id', count(*) FILTER (WHERE comment_id IS NULL) FROM stg_instagram_comments
UNION ALL SELECT 'stg_instagram_comments', 'comment_timestamp', count(*) FILTER (WHERE comment_timestamp IS NULL) FROM stg_instagram_comments
UNION ALL SELECT 'stg_instagram_comments', 'sentiment', count(*) FILTER (WHERE sentiment IS NULL) FROM stg_instagram_comments
UNION ALL SELECT 'stg_tiktok_posts', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok_posts', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok_posts', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok_posts', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok_posts', 'content_format', count(*) FILTER (WHERE content_format IS NULL) FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok_comments', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM stg_tiktok_comments
UNION ALL SELECT 'stg_tiktok_comments', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM stg_tiktok_comments
UNION ALL SELECT 'stg_tiktok_comments', 'comment_id', count(*) FILTER (WHERE comment_id IS NULL) FROM stg_tiktok_comments
UNION ALL SELECT 'stg_tiktok_comments', 'comment_timestamp', count(*) FILTER (WHERE comment_timestamp IS NULL) FROM stg_tiktok_comments
UNION ALL SELECT 'stg_tiktok_comments', 'sentiment', count(*) FILTER (WHERE sentiment IS NULL) FROM stg_tiktok_comments
UNION ALL SELECT 'int_instagram_metrics', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM int_instagram_metrics
UNION ALL SELECT 'int_instagram_metrics', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM int_instagram_metrics
UNION ALL SELECT 'int_instagram_metrics', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM int_instagram_metrics
UNION ALL SELECT 'int_instagram_metrics', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM int_instagram_metrics
UNION ALL SELECT 'int_tiktok_metrics', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM int_tiktok_metrics
UNION ALL SELECT 'int_tiktok_metrics', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM int_tiktok_metrics
UNION ALL SELECT 'int_tiktok_metrics', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM int_tiktok_metrics
UNION ALL SELECT 'int_tiktok_metrics', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM int_tiktok_metrics
UNION ALL SELECT 'int_content_unified', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM int_content_unified
UNION ALL SELECT 'int_content_unified', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM int_content_unified
UNION ALL SELECT 'int_content_unified', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM int_content_unified
UNION ALL SELECT 'int_content_unified', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM int_content_unified
UNION ALL SELECT 'int_content_unified', 'engagement_total', count(*) FILTER (WHERE engagement_total IS NULL) FROM int_content_unified
UNION ALL SELECT 'int_comments_unified', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM int_comments_unified
UNION ALL SELECT 'int_comments_unified', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM int_comments_unified
UNION ALL SELECT 'int_comments_unified', 'comment_id', count(*) FILTER (WHERE comment_id IS NULL) FROM int_comments_unified
UNION ALL SELECT 'int_comments_unified', 'comment_timestamp', count(*) FILTER (WHERE comment_timestamp IS NULL) FROM int_comments_unified
UNION ALL SELECT 'int_comments_unified', 'sentiment', count(*) FILTER (WHERE sentiment IS NULL) FROM int_comments_unified
UNION ALL SELECT 'mart_content_performance', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_content_performance', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_content_performance', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_content_performance', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_content_performance', 'publish_date', count(*) FILTER (WHERE publish_date IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_content_performance', 'weekday', count(*) FILTER (WHERE weekday IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_content_performance', 'engagement_total', count(*) FILTER (WHERE engagement_total IS NULL) FROM mart_content_performance
UNION ALL SELECT 'mart_comment_sentiment', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM mart_comment_sentiment
UNION ALL SELECT 'mart_comment_sentiment', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM mart_comment_sentiment
UNION ALL SELECT 'mart_comment_sentiment', 'comment_id', count(*) FILTER (WHERE comment_id IS NULL) FROM mart_comment_sentiment
UNION ALL SELECT 'mart_comment_sentiment', 'comment_timestamp', count(*) FILTER (WHERE comment_timestamp IS NULL) FROM mart_comment_sentiment
UNION ALL SELECT 'mart_comment_sentiment', 'sentiment', count(*) FILTER (WHERE sentiment IS NULL) FROM mart_comment_sentiment
UNION ALL SELECT 'mart_content_with_sentiment', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM mart_content_with_sentiment
UNION ALL SELECT 'mart_content_with_sentiment', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM mart_content_with_sentiment
UNION ALL SELECT 'mart_content_with_sentiment', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM mart_content_with_sentiment
UNION ALL SELECT 'mart_content_with_sentiment', 'content_format', count(*) FILTER (WHERE content_format IS NULL) FROM mart_content_with_sentiment
UNION ALL SELECT 'mart_content_with_sentiment', 'total_comments_with_sentiment', count(*) FILTER (WHERE total_comments_with_sentiment IS NULL) FROM mart_content_with_sentiment
