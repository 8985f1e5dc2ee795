-- Trips per monthly file and pickup month, with the whole-month offset.
WITH t AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.csv', 1) || '-01',
                           '%Y-%m-%d') AS DATE) AS file_month,
         CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
  FROM trip_records
)
SELECT source_file, file_month, pickup_month,
       CAST((year(pickup_month) * 12 + month(pickup_month))
            - (year(file_month) * 12 + month(file_month)) AS INTEGER) AS month_offset,
       COUNT(*) AS trips
FROM t GROUP BY ALL
