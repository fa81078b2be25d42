-- uses: mart_content_performance, mart_comment_sentiment
SELECT p.account_name, p.platform,
       count(*) FILTER (WHERE c.comment_timestamp < TIMESTAMP '2025-03-01 00:00:00') AS "before",
       count(*) FILTER (WHERE c.comment_timestamp >= TIMESTAMP '2025-03-01 00:00:00'
                          AND c.comment_timestamp < TIMESTAMP '2026-04-01 00:00:00') AS inside,
       count(*) FILTER (WHERE c.comment_timestamp >= TIMESTAMP '2026-04-01 00:00:00') AS "after",
       count(*) FILTER (WHERE c.comment_timestamp IS NULL) AS no_time
FROM mart_content_performance p
JOIN mart_comment_sentiment c ON p.platform = c.platform AND p.content_id = c.content_id
WHERE p.published_at >= TIMESTAMP '2025-03-01 00:00:00' AND p.published_at < TIMESTAMP '2026-04-01 00:00:00'
GROUP BY p.account_name, p.platform
