-- The published extract file of 2024-01-28, numbered in key order.
WITH ex AS ({daily_ml_extract})
SELECT '2024_01_28_df.csv' AS file_name,
       ROW_NUMBER() OVER (ORDER BY day, tpep_pickup_datetime, tpep_dropoff_datetime,
                          passenger_count, PULocationID, DOLocationID, improvement_surcharge,
                          total_amount, congestion_surcharge, month) - 1 AS row_index,
       day, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, PULocationID,
       DOLocationID, improvement_surcharge, total_amount, congestion_surcharge, month, counts
FROM ex
