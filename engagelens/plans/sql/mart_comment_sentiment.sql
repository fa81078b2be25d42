-- uses: int_comments_unified
SELECT platform, content_id, comment_id, comment_timestamp, sentiment, confidence_sentiment
FROM int_comments_unified
