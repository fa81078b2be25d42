-- uses: mart_content_with_sentiment, mart_content_performance
SELECT s.platform, s.content_id, s.account_name, s.content_format, s.engagement_rate, p.published_at,
       p.engagement_total, p.reach,
       s.total_comments_with_sentiment, s.positive_comments, s.neutral_comments, s.negative_comments,
       s.negative_comment_rate
FROM mart_content_with_sentiment s
JOIN mart_content_performance p ON s.platform = p.platform AND s.content_id = p.content_id
