-- uses:
SELECT platform, from_label, to_label, count(*) AS rescorings, count(DISTINCT comment_key) AS comments
FROM (
    SELECT *, row_number() OVER versions AS version, lag(to_label) OVER versions AS from_label
    FROM (
        SELECT DISTINCT raw.*, nullif(trim(comment_id, ' '), '') AS comment_key,
               lower(nullif(trim(predicted_sentiment, ' '), '')) AS to_label,
               CAST(replace(nullif(trim(comment_timestamp, ' '), ''), ' UTC', '+00') AS TIMESTAMPTZ) AS comment_ts
        FROM (SELECT 'instagram' AS platform, * FROM instagram_comments
              UNION ALL SELECT 'tiktok', * FROM tiktok_comments) raw
    ) parsed
    WHERE comment_key IS NOT NULL
    WINDOW versions AS (
        PARTITION BY platform, comment_key
        ORDER BY comment_ts NULLS FIRST, social_media NULLS FIRST, post_id NULLS FIRST, comment_id NULLS FIRST,
                 comment_timestamp NULLS FIRST, predicted_sentiment NULLS FIRST, confidence_sentiment NULLS FIRST)
) ordered
WHERE version > 1
GROUP BY platform, from_label, to_label
