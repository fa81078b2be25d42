-- uses: stg_instagram_media, stg_tiktok_posts
SELECT 'stg_instagram__media' AS source, content_id, 'like_count' AS metric, like_count AS value FROM stg_instagram_media
UNION ALL SELECT 'stg_instagram__media', content_id, 'comments_count', comments_count FROM stg_instagram_media
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'likes', likes FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'comments', comments FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'shares', shares FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'video_views', video_views FROM stg_tiktok_posts
UNION ALL SELECT 'stg_tiktok__posts', content_id, 'reach', reach FROM stg_tiktok_posts
