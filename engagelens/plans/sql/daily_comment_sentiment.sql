-- uses: mart_comment_sentiment
SELECT platform, CAST(comment_timestamp AS DATE) AS day, count(*) AS comments,
       count(*) FILTER (WHERE sentiment = 'positivo') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutro') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negativo') AS negative,
       count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('positivo', 'neutro', 'negativo')) AS other
FROM mart_comment_sentiment
WHERE comment_timestamp IS NOT NULL
GROUP BY platform, CAST(comment_timestamp AS DATE)
