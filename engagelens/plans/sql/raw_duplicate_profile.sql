-- uses:
SELECT 'instagram_media' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE nullif(trim(id, ' '), '') IS NULL) AS blank_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_media)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_media)) AS duplicate_rows,
       count(DISTINCT nullif(trim(id, ' '), '')) AS distinct_keys,
       (SELECT count(*) FROM (SELECT nullif(trim(id, ' '), '') k FROM (SELECT DISTINCT * FROM instagram_media)
                              WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2)) AS versioned_keys
FROM instagram_media
UNION ALL
SELECT 'instagram_media_insights', count(*), count(*) FILTER (WHERE nullif(trim(id, ' '), '') IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_media_insights)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_media_insights)),
       count(DISTINCT nullif(trim(id, ' '), '')),
       (SELECT count(*) FROM (SELECT nullif(trim(id, ' '), '') k FROM (SELECT DISTINCT * FROM instagram_media_insights)
                              WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2))
FROM instagram_media_insights
UNION ALL
SELECT 'instagram_comments', count(*), count(*) FILTER (WHERE nullif(trim(comment_id, ' '), '') IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_comments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_comments)),
       count(DISTINCT nullif(trim(comment_id, ' '), '')),
       (SELECT count(*) FROM (SELECT nullif(trim(comment_id, ' '), '') k FROM (SELECT DISTINCT * FROM instagram_comments)
                              WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2))
FROM instagram_comments
UNION ALL
SELECT 'tiktok_posts', count(*), count(*) FILTER (WHERE nullif(trim(item_id, ' '), '') IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tiktok_posts)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tiktok_posts)),
       count(DISTINCT nullif(trim(item_id, ' '), '')),
       (SELECT count(*) FROM (SELECT nullif(trim(item_id, ' '), '') k FROM (SELECT DISTINCT * FROM tiktok_posts)
                              WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2))
FROM tiktok_posts
UNION ALL
SELECT 'tiktok_comments', count(*), count(*) FILTER (WHERE nullif(trim(comment_id, ' '), '') IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tiktok_comments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tiktok_comments)),
       count(DISTINCT nullif(trim(comment_id, ' '), '')),
       (SELECT count(*) FROM (SELECT nullif(trim(comment_id, ' '), '') k FROM (SELECT DISTINCT * FROM tiktok_comments)
                              WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2))
FROM tiktok_comments
