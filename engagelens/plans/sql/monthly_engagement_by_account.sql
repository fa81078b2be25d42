-- uses: content_units
SELECT account_name, platform, month, contents, engagement_total, rated_contents,
       CASE WHEN rated_contents = 0 THEN NULL ELSE
       CAST(CAST(sign(mean_units) * ((2 * abs(mean_units) + CAST('10000000000000000000' AS HUGEINT))
                                     // CAST('20000000000000000000' AS HUGEINT)) AS DECIMAL(38,0))
            * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS avg_engagement_rate
FROM (
    SELECT account_name, platform, CAST(date_trunc('month', published_at) AS DATE) AS month,
           count(*) AS contents, CAST(sum(engagement_total) AS BIGINT) AS engagement_total,
           count(rate_units) AS rated_contents,
           CASE WHEN count(rate_units) = 0 THEN NULL ELSE
           sign(sum(rate_units)) * ((2 * abs(sum(rate_units)) + count(rate_units)) // (2 * count(rate_units))) END AS mean_units
    FROM content_units
    WHERE published_at IS NOT NULL
    GROUP BY account_name, platform, CAST(date_trunc('month', published_at) AS DATE)
) g
