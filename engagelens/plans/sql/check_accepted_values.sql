-- uses: stg_instagram_media, stg_instagram_insights, stg_instagram_comments, stg_tiktok_posts, stg_tiktok_comments, int_content_unified, int_comments_unified, mart_content_performance, mart_comment_sentiment, mart_content_with_sentiment
SELECT 'stg_instagram_media' AS model, 'platform' AS column_name, platform AS value, count(*) AS rows FROM stg_instagram_media WHERE platform NOT IN ('instagram') GROUP BY platform
UNION ALL SELECT 'stg_instagram_insights', 'platform', platform, count(*) FROM stg_instagram_insights WHERE platform NOT IN ('instagram') GROUP BY platform
UNION ALL SELECT 'stg_instagram_comments', 'platform', platform, count(*) FROM stg_instagram_comments WHERE platform NOT IN ('instagram') GROUP BY platform
UNION ALL SELECT 'stg_instagram_comments', 'sentiment', sentiment, count(*) FROM stg_instagram_comments WHERE sentiment NOT IN ('positivo', 'neutro', 'negativo') GROUP BY sentiment
UNION ALL SELECT 'stg_tiktok_posts', 'platform', platform, count(*) FROM stg_tiktok_posts WHERE platform NOT IN ('tiktok') GROUP BY platform
UNION ALL SELECT 'stg_tiktok_posts', 'content_format', content_format, count(*) FROM stg_tiktok_posts WHERE content_format NOT IN ('VIDEO') GROUP BY content_format
UNION ALL SELECT 'stg_tiktok_comments', 'platform', platform, count(*) FROM stg_tiktok_comments WHERE platform NOT IN ('tiktok') GROUP BY platform
UNION ALL SELECT 'stg_tiktok_comments', 'sentiment', sentiment, count(*) FROM stg_tiktok_comments WHERE sentiment NOT IN ('positivo', 'neutro', 'negativo') GROUP BY sentiment
UNION ALL SELECT 'int_content_unified', 'platform', platform, count(*) FROM int_content_unified WHERE platform NOT IN ('instagram', 'tiktok') GROUP BY platform
UNION ALL SELECT 'int_comments_unified', 'platform', platform, count(*) FROM int_comments_unified WHERE platform NOT IN ('instagram', 'tiktok') GROUP BY platform
UNION ALL SELECT 'int_comments_unified', 'sentiment', sentiment, count(*) FROM int_comments_unified WHERE sentiment NOT IN ('positivo', 'neutro', 'negativo') GROUP BY sentiment
UNION ALL SELECT 'mart_content_performance', 'platform', platform, count(*) FROM mart_content_performance WHERE platform NOT IN ('instagram', 'tiktok') GROUP BY platform
UNION ALL SELECT 'mart_comment_sentiment', 'platform', platform, count(*) FROM mart_comment_sentiment WHERE platform NOT IN ('instagram', 'tiktok') GROUP BY platform
UNION ALL SELECT 'mart_comment_sentiment', 'sentiment', sentiment, count(*) FROM mart_comment_sentiment WHERE sentiment NOT IN ('positivo', 'neutro', 'negativo') GROUP BY sentiment
UNION ALL SELECT 'mart_content_with_sentiment', 'platform', platform, count(*) FROM mart_content_with_sentiment WHERE platform NOT IN ('instagram', 'tiktok') GROUP BY platform
