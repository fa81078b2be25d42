-- uses: mart_content_performance
-- The content mart with each rate in units of 1e-21, for exact means.
SELECT *,
       CASE WHEN reach IS NULL OR reach = 0 THEN NULL
            ELSE sign(engagement_total) * sign(reach)
                 * ((2 * abs(CAST(engagement_total AS HUGEINT)) * CAST('100000000000000000000000' AS HUGEINT) + abs(reach))
                    // (2 * abs(CAST(reach AS HUGEINT)))) END AS rate_units
FROM mart_content_performance
