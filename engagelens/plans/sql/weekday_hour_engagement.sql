-- uses: rated_content
SELECT account_name, weekday, hour, contents,
       CAST(CAST(sign(mean_units) * ((2 * abs(mean_units) + CAST('10000000000000000000' AS HUGEINT))
                                     // CAST('20000000000000000000' AS HUGEINT)) AS DECIMAL(38,0))
            * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_engagement_rate
FROM (
    SELECT account_name, weekday, CAST(hour(published_at) AS INTEGER) AS hour, count(*) AS contents,
           sign(sum(rate_units)) * ((2 * abs(sum(rate_units)) + count(*)) // (2 * count(*))) AS mean_units
    FROM rated_content
    GROUP BY account_name, weekday, CAST(hour(published_at) AS INTEGER)
) g
