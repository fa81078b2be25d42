-- uses: mart_comment_sentiment
SELECT platform, content_id, count(*) AS total_comments_with_sentiment,
       count(*) FILTER (WHERE sentiment = 'positivo') AS positive_comments,
       count(*) FILTER (WHERE sentiment = 'neutro') AS neutral_comments,
       count(*) FILTER (WHERE sentiment = 'negativo') AS negative_comments
FROM mart_comment_sentiment GROUP BY platform, content_id
