-- uses: raw_dates
SELECT table_name, column_name, kind, value FROM raw_dates WHERE instant IS NULL
