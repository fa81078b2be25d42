-- uses:
-- The caption of the winning raw row of each Instagram post.
SELECT nullif(trim(id, ' '), '') AS content_id, caption
FROM instagram_media
WHERE nullif(trim(id, ' '), '') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nullif(trim(id, ' '), '')
    ORDER BY content_source DESC NULLS LAST, id DESC NULLS LAST, username DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, like_count DESC NULLS LAST, media_type DESC NULLS LAST,
             comments_count DESC NULLS LAST, is_comment_enabled DESC NULLS LAST,
             media_product_type DESC NULLS LAST, caption DESC NULLS LAST) = 1
