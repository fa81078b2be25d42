-- uses: best_weekday_per_account, most_negative_platform, top_content, top_content_per_account, best_format_per_account
SELECT 'best_weekday_per_account' AS report, (SELECT count(*) FROM best_weekday_per_account) AS row_count,
       'account_name, weekday_name, weekday, avg_engagement_rate' AS columns
UNION ALL SELECT 'most_negative_platform', (SELECT count(*) FROM most_negative_platform),
       'account_name, platform, total_comments, negative_comments, negative_comment_rate'
UNION ALL SELECT 'top_content', (SELECT count(*) FROM top_content),
       'platform, content_id, account_name, content_format, published_at, engagement_total, reach, engagement_rate'
UNION ALL SELECT 'top_content_per_account', (SELECT count(*) FROM top_content_per_account),
       'platform, content_id, account_name, content_format, published_at, engagement_total, reach, engagement_rate'
UNION ALL SELECT 'best_format_per_account', (SELECT count(*) FROM best_format_per_account),
       'account_name, content_format, avg_engagement_rate'
