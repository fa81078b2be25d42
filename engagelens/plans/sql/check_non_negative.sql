-- uses: stg_instagram_media, stg_tiktok_posts
SELECT 'stg_instagram__media' AS source, content_id, 'like_count' AS metric, like_count AS value FROM stg_instagram_media WHERE like_count < 0
UNION ALL SELECT 'stg_instagram__media', content_id, 'comments_count', comments_count FROM stg_instagram_media WHERE comments_count < 0
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'likes', likes FROM stg_tiktok_posts WHERE likes < 0
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'comments', comments FROM stg_tiktok_posts WHERE comments < 0
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'shares', shares FROM stg_tiktok_posts WHERE shares < 0
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'video_views', video_views FROM stg_tiktok_posts WHERE video_views < 0
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'reach', reach FROM stg_tiktok_posts WHERE reach < 0
