-- uses:
SELECT c.* FROM instagram_comments c
WHERE nullif(trim(c.post_id, ' '), '') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM instagram_media p WHERE p.id = c.post_id)
