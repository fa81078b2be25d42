-- uses: mart_comment_sentiment, stg_instagram_media, stg_tiktok_posts
SELECT w.platform, w.content_id, a.account_name, w.started_at, w.ended_at, w.negative_comments, w.comments,
       CAST((20000 * w.negative_comments + w.comments) // (2 * w.comments) AS DECIMAL(38,0))
           * CAST('0.0001' AS DECIMAL(4,4)) AS negative_share
FROM (
    SELECT n.platform, n.content_id, n.started_at, n.ended_at, n.negative_comments, count(*) AS comments
    FROM (
        SELECT platform, content_id, wave, min(comment_timestamp) AS started_at, max(comment_timestamp) AS ended_at,
               count(*) AS negative_comments
        FROM (
            SELECT *, sum(begins) OVER (PARTITION BY platform, content_id ORDER BY comment_timestamp, comment_id) AS wave
            FROM (
                SELECT *, CASE WHEN comment_timestamp - lag(comment_timestamp) OVER (
                                        PARTITION BY platform, content_id ORDER BY comment_timestamp, comment_id)
                                    <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins
                FROM mart_comment_sentiment
                WHERE sentiment = 'negativo' AND content_id IS NOT NULL AND comment_timestamp IS NOT NULL
            ) gaps
        ) numbered
        GROUP BY platform, content_id, wave HAVING count(*) >= 10
    ) n
    JOIN mart_comment_sentiment c ON c.platform = n.platform AND c.content_id = n.content_id
        AND c.comment_timestamp BETWEEN n.started_at AND n.ended_at
    GROUP BY ALL
) w
LEFT JOIN (SELECT platform, content_id, account_name FROM stg_instagram_media
           UNION ALL SELECT platform, content_id, account_name FROM stg_tiktok_posts) a
  ON a.platform = w.platform AND a.content_id = w.content_id
