-- uses:
SELECT 'instagram_comments' AS table_name,
       count(*) FILTER (WHERE nullif(trim(predicted_sentiment, ' '), '') IS NULL
                           OR lower(trim(predicted_sentiment, ' ')) NOT IN ('positivo', 'neutro', 'negativo')) AS invalid_rows,
       'critical' AS severity
FROM instagram_comments
UNION ALL
SELECT 'tiktok_comments',
       count(*) FILTER (WHERE nullif(trim(predicted_sentiment, ' '), '') IS NULL
                           OR lower(trim(predicted_sentiment, ' ')) NOT IN ('positivo', 'neutro', 'negativo')),
       'critical'
FROM tiktok_comments
