-- uses: mart_content_performance, mart_comment_sentiment
SELECT p.platform, p.content_id, p.account_name, p.content_format, p.engagement_rate,
       coalesce(c.total, 0) AS total_comments_with_sentiment,
       coalesce(c.positive, 0) AS positive_comments,
       coalesce(c.neutral, 0) AS neutral_comments,
       coalesce(c.negative, 0) AS negative_comments,
       CASE WHEN coalesce(c.total, 0) = 0 THEN NULL
            ELSE CAST(CAST((2 * CAST(c.negative AS HUGEINT) * CAST('1000000000000000000000' AS HUGEINT) + c.total)
                           // (2 * CAST(c.total AS HUGEINT)) AS DECIMAL(38,0))
                      * CAST('0.000000000000000000001' AS DECIMAL(21,21)) AS DECIMAL(35,21)) END
           AS negative_comment_rate
FROM mart_content_performance p
LEFT JOIN (
    SELECT platform, content_id,
           CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE sentiment = 'positivo') AS BIGINT) AS positive,
           CAST(count(*) FILTER (WHERE sentiment = 'neutro') AS BIGINT) AS neutral,
           CAST(count(*) FILTER (WHERE sentiment = 'negativo') AS BIGINT) AS negative
    FROM mart_comment_sentiment
    GROUP BY platform, content_id
) c ON p.platform = c.platform AND p.content_id = c.content_id
