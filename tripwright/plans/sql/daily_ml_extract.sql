-- Trips of 2024-01-28 collapsed on the ten extract keys; null keys dropped.
WITH sel AS (
  SELECT 28 AS day, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         PULocationID, DOLocationID, improvement_surcharge, total_amount,
         congestion_surcharge, 1 AS month
  FROM trip_records
  WHERE source_file = 'yellow_tripdata_2024-01.csv' AND day(tpep_pickup_datetime) = 28
)
SELECT DATE '2024-01-28' AS run_date, *, COUNT(*) AS counts
FROM sel
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL
  AND congestion_surcharge IS NOT NULL
GROUP BY ALL
