-- uses: mart_comment_sentiment
-- The existing parent of each comment that answers another one.
SELECT c.platform, c.comment_id, c.content_id, c.sentiment, p.comment_id AS parent_id
FROM mart_comment_sentiment c
LEFT JOIN (
    SELECT lower(trim(social_media, ' ')) AS platform, trim(comment_id, ' ') AS comment_id,
           max(trim(parent_comment_id, ' ')) AS parent_id
    FROM comment_replies
    WHERE trim(social_media, ' ') <> '' AND trim(comment_id, ' ') <> '' AND trim(parent_comment_id, ' ') <> ''
    GROUP BY ALL
) l ON l.platform = c.platform AND l.comment_id = c.comment_id
LEFT JOIN mart_comment_sentiment p ON p.platform = c.platform AND p.comment_id = l.parent_id
