-- uses: int_instagram_metrics, int_tiktok_metrics
SELECT platform, content_id, account_name, published_at, content_format, likes, comments, shares,
       views, reach, saves_or_favorites, profile_visits_or_profile_views, new_followers_or_follows,
       total_interactions, video_duration, engagement_total,
       CAST(CAST(CASE WHEN reach IS NULL OR reach = 0 THEN NULL
                      ELSE sign(engagement_total) * sign(reach)
                           * ((2 * abs(CAST(engagement_total AS HUGEINT)) * CAST('100000000000000000000000' AS HUGEINT) + abs(reach))
                              // (2 * abs(CAST(reach AS HUGEINT)))) END AS DECIMAL(38,0))
            * CAST('0.000000000000000000001' AS DECIMAL(21,21)) AS DECIMAL(35,21)) AS engagement_rate
FROM (
    SELECT *,
           CAST(CASE WHEN platform = 'instagram'
                     THEN coalesce(total_interactions, likes + comments + shares + saves_or_favorites
                                   + profile_visits_or_profile_views + new_followers_or_follows, 0)
                     WHEN platform = 'tiktok'
                     THEN coalesce(likes + comments + shares + saves_or_favorites
                                   + profile_visits_or_profile_views + new_followers_or_follows, 0)
                     ELSE 0 END AS BIGINT) AS engagement_total
    FROM (
        SELECT platform, content_id, account_name, published_at, content_format,
               likes, comments_count AS comments, CAST(0 AS BIGINT) AS shares, views, reach,
               saved AS saves_or_favorites, profile_visits AS profile_visits_or_profile_views,
               follows AS new_followers_or_follows, total_interactions,
               CAST(NULL AS DECIMAL(38,18)) AS video_duration
        FROM int_instagram_metrics
        UNION ALL
        SELECT platform, content_id, account_name, published_at, content_format,
               likes, comments, shares, video_views AS views, reach,
               favorites AS saves_or_favorites, profile_views AS profile_visits_or_profile_views,
               new_followers AS new_followers_or_follows, CAST(NULL AS BIGINT) AS total_interactions,
               video_duration
        FROM int_tiktok_metrics
    ) conformed
) totals
