-- uses: int_content_unified, stg_instagram_media
SELECT platform, content_source, branch, count(*) AS contents, CAST(sum(engagement_total) AS BIGINT) AS engagement_total
FROM (
    SELECT u.platform, m.content_source, u.engagement_total,
           CASE WHEN u.platform = 'instagram' AND u.total_interactions IS NOT NULL THEN 'reported'
                WHEN u.likes IS NOT NULL AND u.comments IS NOT NULL AND u.shares IS NOT NULL
                     AND u.saves_or_favorites IS NOT NULL AND u.profile_visits_or_profile_views IS NOT NULL
                     AND u.new_followers_or_follows IS NOT NULL THEN 'sum'
                ELSE 'zero' END AS branch
    FROM int_content_unified u
    LEFT JOIN stg_instagram_media m ON u.platform = m.platform AND u.content_id = m.content_id
) b
GROUP BY platform, content_source, branch
