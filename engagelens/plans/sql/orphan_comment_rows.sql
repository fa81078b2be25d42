-- uses: mart_comment_sentiment, mart_content_performance
SELECT c.platform, c.comment_id, c.content_id, c.comment_timestamp, c.sentiment
FROM mart_comment_sentiment c
WHERE NOT EXISTS (SELECT 1 FROM mart_content_performance p
                  WHERE p.platform = c.platform AND p.content_id = c.content_id)
