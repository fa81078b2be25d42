-- uses: mart_content_performance, mart_comment_sentiment
SELECT platform, age_days, count(*) AS comments, count(*) FILTER (WHERE sentiment = 'negativo') AS negative
FROM (
    SELECT c.platform, c.sentiment,
           CAST(least(floor((epoch_us(c.comment_timestamp) - epoch_us(p.published_at)) / 86400000000), 31) AS INTEGER) AS age_days
    FROM mart_comment_sentiment c
    JOIN mart_content_performance p ON c.platform = p.platform AND c.content_id = p.content_id
    WHERE c.comment_timestamp IS NOT NULL AND p.published_at IS NOT NULL
) a
GROUP BY platform, age_days
