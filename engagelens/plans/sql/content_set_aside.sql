-- uses: stg_instagram_media, stg_tiktok_posts
-- All staged content with the reasons that speak against it.
SELECT 'stg_instagram_media' AS model, platform, content_id, list_filter([
           CASE WHEN account_name IS NULL OR published_at IS NULL OR content_format IS NULL THEN 'missing' END,
           CASE WHEN like_count < 0 OR comments_count < 0 THEN 'negative' END,
           CASE WHEN content_id IN (SELECT content_id FROM stg_tiktok_posts) THEN 'shared_id' END],
       lambda r: r IS NOT NULL) AS reasons
FROM stg_instagram_media
UNION ALL
SELECT 'stg_tiktok_posts', platform, content_id, list_filter([
           CASE WHEN account_name IS NULL OR published_at IS NULL OR content_format IS NULL THEN 'missing' END,
           CASE WHEN likes < 0 OR comments < 0 OR shares < 0 OR video_views < 0 OR reach < 0 THEN 'negative' END,
           CASE WHEN content_id IN (SELECT content_id FROM stg_instagram_media) THEN 'shared_id' END],
       lambda r: r IS NOT NULL)
FROM stg_tiktok_posts
