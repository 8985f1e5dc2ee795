-- Dates from 2024-01-01 to 2024-04-30 that no daily extract file is named for.
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-01-01', DATE '2024-04-30', INTERVAL 1 DAY) AS t(d)
), files AS (
  SELECT DISTINCT CAST(try_strptime(regexp_extract(source_file, '(\d{4}_\d{2}_\d{2})_df\.csv', 1), '%Y_%m_%d') AS DATE) AS run_date
  FROM extract_rows
)
SELECT run_date FROM days WHERE run_date NOT IN (SELECT run_date FROM files WHERE run_date IS NOT NULL)
