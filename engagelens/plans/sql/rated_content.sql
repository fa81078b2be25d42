-- uses: mart_content_performance
-- Content of the reporting period with a rate, plus the rate in units of 1e-21 for exact means.
SELECT *,
       sign(engagement_total) * sign(reach)
       * ((2 * abs(CAST(engagement_total AS HUGEINT)) * CAST('100000000000000000000000' AS HUGEINT) + abs(reach))
          // (2 * abs(CAST(reach AS HUGEINT)))) AS rate_units
FROM mart_content_performance
WHERE engagement_rate IS NOT NULL
  AND published_at >= TIMESTAMP '2025-03-01 00:00:00'
  AND published_at < TIMESTAMP '2026-04-01 00:00:00'
