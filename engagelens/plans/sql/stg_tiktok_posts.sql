-- uses:
SELECT 'tiktok' AS platform,
       content_id,
       nullif(trim(business_username, ' '), '') AS account_name,
       make_timestamp(CAST(CAST(nullif(trim(create_time, ' '), '') AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS published_at,
       'VIDEO' AS content_format,
       CAST(nullif(trim(likes, ' '), '') AS BIGINT) AS likes,
       CAST(nullif(trim(comments, ' '), '') AS BIGINT) AS comments,
       CAST(nullif(trim(shares, ' '), '') AS BIGINT) AS shares,
       CAST(nullif(trim(video_views, ' '), '') AS BIGINT) AS video_views,
       CAST(nullif(trim(reach, ' '), '') AS BIGINT) AS reach,
       CAST(nullif(trim(favorites, ' '), '') AS BIGINT) AS favorites,
       CAST(nullif(trim(profile_views, ' '), '') AS BIGINT) AS profile_views,
       CAST(nullif(trim(new_followers, ' '), '') AS BIGINT) AS new_followers,
       CAST(nullif(trim(total_time_watched, ' '), '') AS BIGINT) AS total_time_watched,
       CAST(nullif(trim(average_time_watched, ' '), '') AS DECIMAL(38,18)) AS average_time_watched,
       CAST(nullif(trim(full_video_watched_rate, ' '), '') AS DECIMAL(38,18)) AS full_video_watched_rate,
       CAST(nullif(trim(video_duration, ' '), '') AS DECIMAL(38,18)) AS video_duration,
       CAST(nullif(trim(app_download_clicks, ' '), '') AS BIGINT) AS app_download_clicks,
       CAST(nullif(trim(lead_submissions, ' '), '') AS BIGINT) AS lead_submissions,
       CAST(nullif(trim(phone_number_clicks, ' '), '') AS BIGINT) AS phone_number_clicks,
       CAST(nullif(trim(website_clicks, ' '), '') AS BIGINT) AS website_clicks
FROM (
    SELECT *,
           nullif(trim(item_id, ' '), '') AS content_id,
           row_number() OVER (
               PARTITION BY nullif(trim(item_id, ' '), '')
               ORDER BY item_id DESC NULLS LAST, create_time DESC NULLS LAST,
                        business_username DESC NULLS LAST, likes DESC NULLS LAST,
                        comments DESC NULLS LAST, shares DESC NULLS LAST, video_views DESC NULLS LAST,
                        reach DESC NULLS LAST, favorites DESC NULLS LAST, profile_views DESC NULLS LAST,
                        new_followers DESC NULLS LAST, total_time_watched DESC NULLS LAST,
                        average_time_watched DESC NULLS LAST, full_video_watched_rate DESC NULLS LAST,
                        video_duration DESC NULLS LAST, app_download_clicks DESC NULLS LAST,
                        lead_submissions DESC NULLS LAST, phone_number_clicks DESC NULLS LAST,
                        website_clicks DESC NULLS LAST) AS rn
    FROM tiktok_posts
) ranked
WHERE content_id IS NOT NULL AND rn = 1
