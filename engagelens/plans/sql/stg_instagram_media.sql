-- uses:
SELECT 'instagram' AS platform,
       content_id,
       nullif(trim(username, ' '), '') AS account_name,
       timezone('UTC', CAST(replace(nullif(trim("timestamp", ' '), ''), ' UTC', '+00') AS TIMESTAMPTZ)) AS published_at,
       lower(nullif(trim(content_source, ' '), '')) AS content_source,
       upper(nullif(trim(media_type, ' '), '')) AS media_type,
       upper(nullif(trim(media_product_type, ' '), '')) AS content_format,
       CAST(nullif(trim(like_count, ' '), '') AS BIGINT) AS like_count,
       CAST(nullif(trim(comments_count, ' '), '') AS BIGINT) AS comments_count,
       CASE lower(nullif(trim(is_comment_enabled, ' '), ''))
            WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_comment_enabled
FROM (
    SELECT *,
           nullif(trim(id, ' '), '') AS content_id,
           row_number() OVER (
               PARTITION BY nullif(trim(id, ' '), '')
               ORDER BY content_source DESC NULLS LAST, id DESC NULLS LAST, username DESC NULLS LAST,
                        "timestamp" DESC NULLS LAST, like_count DESC NULLS LAST, media_type DESC NULLS LAST,
                        comments_count DESC NULLS LAST, is_comment_enabled DESC NULLS LAST,
                        media_product_type DESC NULLS LAST, caption DESC NULLS LAST) AS rn
    FROM instagram_media
) ranked
WHERE content_id IS NOT NULL AND rn = 1
