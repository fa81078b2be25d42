-- uses: content_units
SELECT account_name, instagram_contents, tiktok_contents,
       CASE WHEN ig_rated = 0 THEN NULL ELSE
       CAST(CAST(sign(ig_mean) * ((2 * abs(ig_mean) + CAST('10000000000000000000' AS HUGEINT))
                                  // CAST('20000000000000000000' AS HUGEINT)) AS DECIMAL(38,0))
            * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS instagram_avg_rate,
       CASE WHEN tt_rated = 0 THEN NULL ELSE
       CAST(CAST(sign(tt_mean) * ((2 * abs(tt_mean) + CAST('10000000000000000000' AS HUGEINT))
                                  // CAST('20000000000000000000' AS HUGEINT)) AS DECIMAL(38,0))
            * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS tiktok_avg_rate
FROM (
    SELECT account_name,
           count(*) FILTER (WHERE platform = 'instagram') AS instagram_contents,
           count(*) FILTER (WHERE platform = 'tiktok') AS tiktok_contents,
           count(rate_units) FILTER (WHERE platform = 'instagram') AS ig_rated,
           count(rate_units) FILTER (WHERE platform = 'tiktok') AS tt_rated,
           CASE WHEN count(rate_units) FILTER (WHERE platform = 'instagram') = 0 THEN NULL ELSE
           sign(sum(rate_units) FILTER (WHERE platform = 'instagram'))
           * ((2 * abs(sum(rate_units) FILTER (WHERE platform = 'instagram')) + count(rate_units) FILTER (WHERE platform = 'instagram'))
              // (2 * count(rate_units) FILTER (WHERE platform = 'instagram'))) END AS ig_mean,
           CASE WHEN count(rate_units) FILTER (WHERE platform = 'tiktok') = 0 THEN NULL ELSE
           sign(sum(rate_units) FILTER (WHERE platform = 'tiktok'))
           * ((2 * abs(sum(rate_units) FILTER (WHERE platform = 'tiktok')) + count(rate_units) FILTER (WHERE platform = 'tiktok'))
              // (2 * count(rate_units) FILTER (WHERE platform = 'tiktok'))) END AS tt_mean
    FROM content_units
    WHERE published_at >= TIMESTAMP '2025-03-01 00:00:00' AND published_at < TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY account_name
) g
