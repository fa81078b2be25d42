-- uses: mart_content_performance
SELECT platform, content_id, 'likes' AS metric, likes AS value FROM mart_content_performance
UNION ALL SELECT platform, content_id, 'comments', comments FROM mart_content_performance
UNION ALL SELECT platform, content_id, 'shares', shares FROM mart_content_performance
UNION ALL SELECT platform, content_id, 'reach', reach FROM mart_content_performance
UNION ALL SELECT platform, content_id, 'views', views FROM mart_content_performance
UNION ALL SELECT platform, content_id, 'engagement_total', engagement_total FROM mart_content_performance
