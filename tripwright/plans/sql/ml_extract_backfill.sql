-- ML extracts for every run date from 2023-11-01 to 2024-04-30.
WITH dated AS ({trip_run_dates})
SELECT run_date, day(run_date) AS day, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, PULocationID, DOLocationID, improvement_surcharge, total_amount,
       congestion_surcharge, month(run_date) AS month, COUNT(*) AS counts
FROM dated
WHERE run_date BETWEEN DATE '2023-11-01' AND DATE '2024-04-30'
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL
  AND congestion_surcharge IS NOT NULL
GROUP BY ALL
