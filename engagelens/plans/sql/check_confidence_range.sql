-- uses: stg_instagram_comments, stg_tiktok_comments
SELECT platform, comment_id, confidence_sentiment
FROM (SELECT * FROM stg_instagram_comments UNION ALL SELECT * FROM stg_tiktok_comments) c
WHERE confidence_sentiment < 0 OR confidence_sentiment > 1
