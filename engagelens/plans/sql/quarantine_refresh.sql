-- uses: content_set_aside, stg_instagram_insights, stg_instagram_comments, stg_tiktok_comments
SELECT model, row_id, array_to_string(reasons, ', ') AS reasons
FROM (
    SELECT model, content_id AS row_id, reasons FROM content_set_aside
    UNION ALL
    SELECT 'stg_instagram_insights', content_id, ['orphan'] FROM stg_instagram_insights
    WHERE content_id NOT IN (SELECT content_id FROM content_set_aside WHERE platform = 'instagram' AND len(reasons) = 0)
    UNION ALL
    SELECT CASE platform WHEN 'instagram' THEN 'stg_instagram_comments' ELSE 'stg_tiktok_comments' END, comment_id,
           list_filter([
               CASE WHEN confidence_sentiment < 0 OR confidence_sentiment > 1 THEN 'confidence' END,
               CASE WHEN sentiment NOT IN ('positivo', 'neutro', 'negativo') THEN 'label' END,
               CASE WHEN content_id IS NULL OR comment_timestamp IS NULL OR sentiment IS NULL THEN 'missing' END,
               CASE WHEN content_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM content_set_aside k
                   WHERE k.platform = c.platform AND k.content_id = c.content_id AND len(k.reasons) = 0) THEN 'orphan' END,
               CASE WHEN count(*) OVER (PARTITION BY comment_id) > 1 THEN 'shared_id' END], lambda r: r IS NOT NULL)
    FROM (SELECT * FROM stg_instagram_comments UNION ALL SELECT * FROM stg_tiktok_comments) c
) marked
WHERE len(reasons) > 0
