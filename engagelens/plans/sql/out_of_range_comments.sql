-- uses: mart_comment_sentiment
SELECT * FROM mart_comment_sentiment
WHERE sentiment NOT IN ('positivo', 'neutro', 'negativo') OR confidence_sentiment < 0 OR confidence_sentiment > 1
