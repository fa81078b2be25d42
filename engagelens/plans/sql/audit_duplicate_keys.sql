-- uses:
SELECT 'instagram_media' AS table_name, 'id' AS column_name,
       (SELECT count(*) FROM (SELECT id FROM instagram_media WHERE nullif(trim(id, ' '), '') IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys,
       'warning' AS severity
UNION ALL SELECT 'instagram_media_insights', 'id',
       (SELECT count(*) FROM (SELECT id FROM instagram_media_insights WHERE nullif(trim(id, ' '), '') IS NOT NULL GROUP BY id HAVING count(*) > 1)), 'warning'
UNION ALL SELECT 'instagram_comments', 'comment_id',
       (SELECT count(*) FROM (SELECT comment_id FROM instagram_comments WHERE nullif(trim(comment_id, ' '), '') IS NOT NULL GROUP BY comment_id HAVING count(*) > 1)), 'warning'
UNION ALL SELECT 'tiktok_posts', 'item_id',
       (SELECT count(*) FROM (SELECT item_id FROM tiktok_posts WHERE nullif(trim(item_id, ' '), '') IS NOT NULL GROUP BY item_id HAVING count(*) > 1)), 'warning'
UNION ALL SELECT 'tiktok_comments', 'comment_id',
       (SELECT count(*) FROM (SELECT comment_id FROM tiktok_comments WHERE nullif(trim(comment_id, ' '), '') IS NOT NULL GROUP BY comment_id HAVING count(*) > 1)), 'warning'
