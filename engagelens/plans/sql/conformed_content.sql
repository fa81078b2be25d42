-- uses: int_instagram_metrics, int_tiktok_metrics
SELECT platform, content_id, account_name, published_at, content_format,
       likes, comments_count AS comments, CAST(0 AS BIGINT) AS shares, views, reach,
       saved AS saves_or_favorites, profile_visits AS profile_visits_or_profile_views,
       follows AS new_followers_or_follows, total_interactions, CAST(NULL AS DECIMAL(38,18)) AS video_duration
FROM int_instagram_metrics
UNION ALL
SELECT platform, content_id, account_name, published_at, content_format,
       likes, comments, shares, video_views, reach, favorites, profile_views, new_followers,
       CAST(NULL AS BIGINT), video_duration
FROM int_tiktok_metrics
