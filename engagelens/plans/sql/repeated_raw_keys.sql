-- uses:
SELECT 'instagram_media' AS table_name, id AS key, count(*) AS rows FROM instagram_media WHERE nullif(trim(id, ' '), '') IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'instagram_media_insights', id, count(*) FROM instagram_media_insights WHERE nullif(trim(id, ' '), '') IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'instagram_comments', comment_id, count(*) FROM instagram_comments WHERE nullif(trim(comment_id, ' '), '') IS NOT NULL GROUP BY comment_id HAVING count(*) > 1
UNION ALL SELECT 'tiktok_posts', item_id, count(*) FROM tiktok_posts WHERE nullif(trim(item_id, ' '), '') IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL SELECT 'tiktok_comments', comment_id, count(*) FROM tiktok_comments WHERE nullif(trim(comment_id, ' '), '') IS NOT NULL GROUP BY comment_id HAVING count(*) > 1
