-- Vendor revenue for 2024-01-28 counting only trips picked up that calendar day.
SELECT DATE '2024-01-28' AS run_date, VendorID, 28 AS day, 1 AS month,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS total_amount
FROM trip_records
WHERE source_file = 'yellow_tripdata_2024-01.csv'
  AND CAST(tpep_pickup_datetime AS DATE) = DATE '2024-01-28'
  AND VendorID IS NOT NULL
GROUP BY VendorID
