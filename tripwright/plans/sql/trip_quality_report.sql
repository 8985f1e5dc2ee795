-- Per monthly file: rows, exact repeats and rows failing each basic check.
WITH t AS (
  SELECT *,
         CAST(try_strptime(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.csv', 1) || '-01',
                           '%Y-%m-%d') AS DATE) AS file_month
  FROM trip_records
), per_file AS (
  SELECT source_file,
         COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
         COUNT(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL) AS null_zone,
         COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_total,
         COUNT(*) FILTER (WHERE file_month IS NULL
                           OR date_trunc('month', tpep_pickup_datetime) <> file_month) AS off_month,
         COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
         COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total
  FROM t GROUP BY source_file
), distinct_rows AS (
  SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM trip_records) GROUP BY source_file
)
SELECT p.source_file, rows, rows - d.n AS repeated_rows, null_vendor, null_zone, null_total,
       off_month, dropoff_before_pickup, negative_total
FROM per_file p JOIN distinct_rows d ON p.source_file = d.source_file
