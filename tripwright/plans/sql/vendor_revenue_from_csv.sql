-- Vendor revenue for 2024-01-28 from the January raw file's usable lines.
WITH s AS ({scan_csv_columns})
SELECT DATE '2024-01-28' AS run_date, VendorID, 28 AS day, 1 AS month,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS total_amount
FROM s
WHERE source_file = 'yellow_tripdata_2024-01.csv' AND day(tpep_pickup_datetime) = 28
  AND VendorID IS NOT NULL
GROUP BY VendorID
