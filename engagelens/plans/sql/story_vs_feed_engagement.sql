-- uses: content_units, stg_instagram_media
SELECT account_name, content_source, contents, rated_contents,
       CASE WHEN rated_contents = 0 THEN NULL ELSE
       CAST(CAST(sign(mean_units) * ((2 * abs(mean_units) + CAST('10000000000000000000' AS HUGEINT))
                                     // CAST('20000000000000000000' AS HUGEINT)) AS DECIMAL(38,0))
            * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS avg_engagement_rate
FROM (
    SELECT p.account_name, m.content_source, count(*) AS contents, count(p.rate_units) AS rated_contents,
           CASE WHEN count(p.rate_units) = 0 THEN NULL ELSE
           sign(sum(p.rate_units)) * ((2 * abs(sum(p.rate_units)) + count(p.rate_units)) // (2 * count(p.rate_units))) END AS mean_units
    FROM content_units p
    LEFT JOIN stg_instagram_media m ON p.content_id = m.content_id
    WHERE p.platform = 'instagram'
      AND p.published_at >= TIMESTAMP '2025-03-01 00:00:00' AND p.published_at < TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY p.account_name, m.content_source
) g
