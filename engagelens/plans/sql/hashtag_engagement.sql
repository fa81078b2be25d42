-- uses: rated_content, stg_instagram_captions
SELECT t.account_name, t.hashtag, count(*) AS contents,
       CAST(round(CAST(sum(t.rate_units) AS DOUBLE) / count(*) / 1e21, 2) AS DECIMAL(38,2)) AS avg_engagement_rate,
       CASE WHEN any_value(a.n) > count(*) THEN
       CAST(round(CAST(any_value(a.total) - sum(t.rate_units) AS DOUBLE) / (any_value(a.n) - count(*)) / 1e21, 2)
            AS DECIMAL(38,2)) END AS avg_rate_without
FROM (
    SELECT DISTINCT r.account_name, r.content_id, r.rate_units, lower(h.tag) AS hashtag
    FROM rated_content r JOIN stg_instagram_captions c ON c.content_id = r.content_id,
         unnest(regexp_extract_all(c.caption, '#([\p{L}\p{M}\p{Nd}_]+)', 1)) AS h(tag)
    WHERE r.platform = 'instagram' AND regexp_matches(h.tag, '\p{L}')
) t
JOIN (SELECT account_name, count(*) AS n, sum(rate_units) AS total FROM rated_content
      WHERE platform = 'instagram' GROUP BY account_name) a ON a.account_name IS NOT DISTINCT FROM t.account_name
GROUP BY t.account_name, t.hashtag
