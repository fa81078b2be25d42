-- uses: mart_content_with_sentiment, mart_content_performance
SELECT s.platform, s.content_id, s.account_name, s.total_comments_with_sentiment AS total_comments,
       s.negative_comments,
       CAST(CAST((2 * ((2 * CAST(s.negative_comments AS HUGEINT) * CAST('1000000000000000000000' AS HUGEINT)
                        + s.total_comments_with_sentiment) // (2 * CAST(s.total_comments_with_sentiment AS HUGEINT)))
                  + CAST('100000000000000000' AS HUGEINT)) // CAST('200000000000000000' AS HUGEINT) AS DECIMAL(38,0))
            * CAST('0.0001' AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS negative_comment_rate
FROM mart_content_with_sentiment s
JOIN mart_content_performance p ON s.platform = p.platform AND s.content_id = p.content_id
WHERE p.published_at >= TIMESTAMP '2025-03-01 00:00:00' AND p.published_at < TIMESTAMP '2026-04-01 00:00:00'
  AND s.negative_comments > 0
ORDER BY s.negative_comments DESC, s.total_comments_with_sentiment DESC, s.platform ASC, s.content_id ASC
LIMIT 10
