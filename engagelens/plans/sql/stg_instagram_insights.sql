-- uses:
SELECT 'instagram' AS platform,
       content_id,
       lower(nullif(trim(content_source, ' '), '')) AS content_source,
       CAST(nullif(trim(likes, ' '), '') AS BIGINT) AS likes,
       CAST(nullif(trim(reach, ' '), '') AS BIGINT) AS reach,
       CAST(nullif(trim(saved, ' '), '') AS BIGINT) AS saved,
       CAST(nullif(trim(views, ' '), '') AS BIGINT) AS views,
       CAST(nullif(trim(shares, ' '), '') AS BIGINT) AS shares,
       CAST(nullif(trim(follows, ' '), '') AS BIGINT) AS follows,
       CAST(nullif(trim(comments, ' '), '') AS BIGINT) AS comments,
       CAST(nullif(trim(replies, ' '), '') AS BIGINT) AS replies,
       CAST(nullif(trim(profile_visits, ' '), '') AS BIGINT) AS profile_visits,
       CAST(nullif(trim(total_interactions, ' '), '') AS BIGINT) AS total_interactions
FROM (
    SELECT *,
           nullif(trim(id, ' '), '') AS content_id,
           row_number() OVER (
               PARTITION BY nullif(trim(id, ' '), '')
               ORDER BY content_source DESC NULLS LAST, id DESC NULLS LAST, likes DESC NULLS LAST,
                        reach DESC NULLS LAST, saved DESC NULLS LAST, views DESC NULLS LAST,
                        shares DESC NULLS LAST, follows DESC NULLS LAST, comments DESC NULLS LAST,
                        replies DESC NULLS LAST, profile_visits DESC NULLS LAST,
                        total_interactions DESC NULLS LAST) AS rn
    FROM instagram_media_insights
) ranked
WHERE content_id IS NOT NULL AND rn = 1
