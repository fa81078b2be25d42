-- uses: int_content_unified
SELECT platform, content_id, account_name, published_at,
       CAST(published_at AS DATE) AS publish_date,
       CAST(dayofweek(published_at) AS INTEGER) AS weekday,
       content_format, likes, comments, shares, reach, views, engagement_total, engagement_rate,
       video_duration
FROM int_content_unified
