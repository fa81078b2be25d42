-- uses: content_units, mart_content_with_sentiment
SELECT account_name, platform, contents, engagement_total, reach,
       CASE WHEN rated = 0 THEN NULL ELSE
       CAST(CAST(sign(mean_units) * ((2 * abs(mean_units) + CAST('10000000000000000000' AS HUGEINT))
                                     // CAST('20000000000000000000' AS HUGEINT)) AS DECIMAL(38,0))
            * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS avg_engagement_rate,
       total_comments, negative_comments,
       CASE WHEN total_comments = 0 THEN NULL ELSE
       CAST(CAST((2 * ((2 * CAST(negative_comments AS HUGEINT) * CAST('1000000000000000000000' AS HUGEINT) + total_comments)
                       // (2 * CAST(total_comments AS HUGEINT))) + CAST('100000000000000000' AS HUGEINT))
                 // CAST('200000000000000000' AS HUGEINT) AS DECIMAL(38,0))
            * CAST('0.0001' AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS negative_comment_rate
FROM (
    SELECT p.account_name, p.platform, count(*) AS contents,
           CAST(coalesce(sum(p.engagement_total), 0) AS BIGINT) AS engagement_total,
           CAST(coalesce(sum(p.reach), 0) AS BIGINT) AS reach,
           count(p.rate_units) AS rated,
           CASE WHEN count(p.rate_units) = 0 THEN NULL ELSE
           sign(sum(p.rate_units)) * ((2 * abs(sum(p.rate_units)) + count(p.rate_units)) // (2 * count(p.rate_units))) END AS mean_units,
           CAST(sum(s.total_comments_with_sentiment) AS BIGINT) AS total_comments,
           CAST(sum(s.negative_comments) AS BIGINT) AS negative_comments
    FROM content_units p
    JOIN mart_content_with_sentiment s ON p.platform = s.platform AND p.content_id = s.content_id
    WHERE p.published_at >= TIMESTAMP '2025-03-01 00:00:00' AND p.published_at < TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY p.account_name, p.platform
) g
