-- Every stored trip with its run date: the day of its file's month whose
-- number is the pickup's day of month, or NULL when the month has no such day.
SELECT *,
       CASE WHEN day(tpep_pickup_datetime) <= day(last_day(file_month))
            THEN file_month + CAST(day(tpep_pickup_datetime) - 1 AS INTEGER) END AS run_date
FROM (
  SELECT *,
         CAST(try_strptime(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.csv', 1) || '-01',
                           '%Y-%m-%d') AS DATE) AS file_month
  FROM trip_records
)
