-- uses: stg_tiktok_posts
SELECT * FROM stg_tiktok_posts
