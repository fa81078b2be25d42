-- uses: stg_instagram_comments, stg_tiktok_comments
SELECT * FROM stg_instagram_comments
UNION ALL
SELECT * FROM stg_tiktok_comments
