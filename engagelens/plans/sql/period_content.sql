-- uses: mart_content_performance
SELECT * FROM mart_content_performance
WHERE published_at >= TIMESTAMP '2025-03-01 00:00:00' AND published_at < TIMESTAMP '2026-04-01 00:00:00'
