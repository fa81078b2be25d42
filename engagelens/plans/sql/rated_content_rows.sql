-- uses: mart_content_performance
SELECT * FROM mart_content_performance WHERE engagement_rate IS NOT NULL
