-- uses:
SELECT 'instagram' AS platform,
       nullif(trim(post_id, ' '), '') AS content_id,
       comment_key AS comment_id,
       comment_ts AS comment_timestamp,
       lower(nullif(trim(predicted_sentiment, ' '), '')) AS sentiment,
       CAST(nullif(trim(confidence_sentiment, ' '), '') AS DECIMAL(38,18)) AS confidence_sentiment
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY comment_key
               ORDER BY comment_ts DESC NULLS LAST, social_media DESC NULLS LAST,
                        post_id DESC NULLS LAST, comment_id DESC NULLS LAST,
                        comment_timestamp DESC NULLS LAST, predicted_sentiment DESC NULLS LAST,
                        confidence_sentiment DESC NULLS LAST) AS rn
    FROM (
        SELECT *,
               nullif(trim(comment_id, ' '), '') AS comment_key,
               timezone('UTC', CAST(replace(nullif(trim(comment_timestamp, ' '), ''), ' UTC', '+00') AS TIMESTAMPTZ)) AS comment_ts
        FROM instagram_comments
    ) parsed
) ranked
WHERE comment_key IS NOT NULL AND rn = 1
