-- uses:
-- Every non-blank raw date value with the instant it names when well shaped (else NULL).
SELECT table_name, column_name, kind, value,
       CASE WHEN kind = 'epoch' THEN
                CASE WHEN regexp_full_match(value, '[0-9]+(\.[0-9]+)?')
                     THEN make_timestamp(CAST(TRY_CAST(value AS DECIMAL(38,6)) * 1000000 AS BIGINT)) END
            ELSE
                CASE WHEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ')
                     THEN timezone('UTC', TRY_CAST(replace(value, ' UTC', '+00') AS TIMESTAMPTZ)) END
       END AS instant
FROM (
    SELECT 'instagram_media' AS table_name, 'timestamp' AS column_name, 'text' AS kind, "timestamp" AS value FROM instagram_media
    UNION ALL SELECT 'instagram_comments', 'comment_timestamp', 'text', comment_timestamp FROM instagram_comments
    UNION ALL SELECT 'tiktok_posts', 'create_time', 'epoch', create_time FROM tiktok_posts
    UNION ALL SELECT 'tiktok_comments', 'comment_timestamp', 'text', comment_timestamp FROM tiktok_comments
) v
WHERE nullif(trim(value, ' '), '') IS NOT NULL
