-- Mean trip total per vendor for run date 2024-01-28: the January file,
-- pickup day of month 28, null vendors dropped.
SELECT DATE '2024-01-28' AS run_date, VendorID, 28 AS day, 1 AS month,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS total_amount
FROM trip_records
WHERE source_file = 'yellow_tripdata_2024-01.csv'
  AND day(tpep_pickup_datetime) = 28
  AND VendorID IS NOT NULL
GROUP BY VendorID
