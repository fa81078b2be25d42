-- uses: stg_instagram_media, stg_instagram_insights, stg_instagram_comments, stg_tiktok_posts, stg_tiktok_comments, int_instagram_metrics, int_tiktok_metrics, int_comments_unified, mart_content_performance, mart_comment_sentiment, mart_content_with_sentiment
SELECT 'stg_instagram_media' AS model, 'content_id' AS column_name, (SELECT count(*) FROM (SELECT content_id FROM stg_instagram_media WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'stg_instagram_insights', 'content_id', (SELECT count(*) FROM (SELECT content_id FROM stg_instagram_insights WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1))
UNION ALL SELECT 'stg_instagram_comments', 'comment_id', (SELECT count(*) FROM (SELECT comment_id FROM stg_instagram_comments WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) > 1))
UNION ALL SELECT 'stg_tiktok_posts', 'content_id', (SELECT count(*) FROM (SELECT content_id FROM stg_tiktok_posts WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1))
UNION ALL SELECT 'stg_tiktok_comments', 'comment_id', (SELECT count(*) FROM (SELECT comment_id FROM stg_tiktok_comments WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) > 1))
UNION ALL SELECT 'int_instagram_metrics', 'content_id', (SELECT count(*) FROM (SELECT content_id FROM int_instagram_metrics WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1))
UNION ALL SELECT 'int_tiktok_metrics', 'content_id', (SELECT count(*) FROM (SELECT content_id FROM int_tiktok_metrics WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1))
UNION ALL SELECT 'int_comments_unified', 'comment_id', (SELECT count(*) FROM (SELECT comment_id FROM int_comments_unified WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) > 1))
UNION ALL SELECT 'mart_content_performance', 'content_id', (SELECT count(*) FROM (SELECT content_id FROM mart_content_performance WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1))
UNION ALL SELECT 'mart_comment_sentiment', 'comment_id', (SELECT count(*) FROM (SELECT comment_id FROM mart_comment_sentiment WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) > 1))
UNION ALL SELECT 'mart_content_with_sentiment', 'content_id', (SELECT count(*) FROM (SELECT content_id FROM mart_content_with_sentiment WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1))
