-- Vendor revenue of the newest version of every trip.
WITH current AS (
  SELECT DISTINCT ON (trip_id) trip_id, VendorID, total_amount, tpep_pickup_datetime,
         strptime(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d')::DATE AS month_start
  FROM trip_versions
  ORDER BY trip_id, version DESC
), dated AS (
  SELECT *, month_start + (day(tpep_pickup_datetime)::INT - 1) AS run_date
  FROM current
  WHERE day(tpep_pickup_datetime) <= day(last_day(month_start)) AND VendorID IS NOT NULL
)
SELECT run_date::DATE AS run_date, VendorID, day(run_date)::INT AS day, month(run_date)::INT AS month, count(*) AS trips,
       sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS total_amount
FROM dated
GROUP BY ALL
