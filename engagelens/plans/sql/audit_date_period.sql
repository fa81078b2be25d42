-- uses: raw_dates
SELECT d.table_name, d.column_name, d.kind, coalesce(r.outside_rows, 0) AS outside_rows, 'warning' AS severity
FROM (VALUES ('instagram_media', 'timestamp', 'text'), ('instagram_comments', 'comment_timestamp', 'text'),
             ('tiktok_posts', 'create_time', 'epoch'), ('tiktok_comments', 'comment_timestamp', 'text'))
     d(table_name, column_name, kind)
LEFT JOIN (SELECT table_name,
                  count(*) FILTER (WHERE instant < TIMESTAMP '2025-03-01 00:00:00'
                                      OR instant >= TIMESTAMP '2026-04-01 00:00:00') AS outside_rows
           FROM raw_dates GROUP BY table_name) r ON d.table_name = r.table_name
