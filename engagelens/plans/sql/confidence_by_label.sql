-- uses: mart_comment_sentiment
SELECT platform, sentiment, count(*) AS comments, count(confidence_sentiment) AS with_confidence,
       min(confidence_sentiment) AS min_confidence, max(confidence_sentiment) AS max_confidence,
       CAST(avg(confidence_sentiment) AS DOUBLE) AS avg_confidence
FROM mart_comment_sentiment
GROUP BY platform, sentiment
