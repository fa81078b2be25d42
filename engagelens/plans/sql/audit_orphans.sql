-- uses:
SELECT 'instagram_media_insights' AS child_table, 'id' AS child_column, 'instagram_media' AS parent_table,
       'id' AS parent_column,
       (SELECT count(*) FROM instagram_media_insights c WHERE nullif(trim(c.id, ' '), '') IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM instagram_media p WHERE p.id = c.id)) AS orphan_rows,
       'warning' AS severity
UNION ALL SELECT 'instagram_comments', 'post_id', 'instagram_media', 'id',
       (SELECT count(*) FROM instagram_comments c WHERE nullif(trim(c.post_id, ' '), '') IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM instagram_media p WHERE p.id = c.post_id)), 'warning'
UNION ALL SELECT 'tiktok_comments', 'post_id', 'tiktok_posts', 'item_id',
       (SELECT count(*) FROM tiktok_comments c WHERE nullif(trim(c.post_id, ' '), '') IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM tiktok_posts p WHERE p.item_id = c.post_id)), 'warning'
