-- uses: mart_content_performance, mart_comment_sentiment
SELECT p.platform, p.content_id, p.account_name, p.published_at, c.comments, c.first_comment_at,
       CAST(trunc((epoch_us(c.first_comment_at) - epoch_us(p.published_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM mart_content_performance p
JOIN (SELECT platform, content_id, count(*) AS comments, min(comment_timestamp) AS first_comment_at
      FROM mart_comment_sentiment GROUP BY platform, content_id) c
  ON p.platform = c.platform AND p.content_id = c.content_id
