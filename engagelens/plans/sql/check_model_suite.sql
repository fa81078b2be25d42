-- uses: check_not_null, check_unique, check_accepted_values, check_relationships, check_confidence_range, check_non_negative
SELECT 'not_null' AS test, model, column_name, failures FROM check_not_null
UNION ALL SELECT 'unique', model, column_name, failures FROM check_unique
UNION ALL
SELECT 'accepted_values', d.model, d.column_name, coalesce(f.failures, 0)
FROM (VALUES ('stg_instagram_media', 'platform'), ('stg_instagram_insights', 'platform'),
             ('stg_instagram_comments', 'platform'), ('stg_instagram_comments', 'sentiment'),
             ('stg_tiktok_posts', 'platform'), ('stg_tiktok_posts', 'content_format'),
             ('stg_tiktok_comments', 'platform'), ('stg_tiktok_comments', 'sentiment'),
             ('int_content_unified', 'platform'), ('int_comments_unified', 'platform'),
             ('int_comments_unified', 'sentiment'), ('mart_content_performance', 'platform'),
             ('mart_comment_sentiment', 'platform'), ('mart_comment_sentiment', 'sentiment'),
             ('mart_content_with_sentiment', 'platform')) d(model, column_name)
LEFT JOIN (SELECT model, column_name, count(*) AS failures FROM check_accepted_values GROUP BY model, column_name) f
  ON d.model = f.model AND d.column_name = f.column_name
UNION ALL SELECT 'relationships', model, column_name, failures FROM check_relationships
UNION ALL SELECT 'confidence_range', NULL, NULL, (SELECT count(*) FROM check_confidence_range)
UNION ALL SELECT 'non_negative', NULL, NULL, (SELECT count(*) FROM check_non_negative)
