-- Typed trips of every valid data line, with the month its file names.
WITH v AS ({trip_csv_verdicts})
SELECT source_file, line_number,
       CAST(strptime(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.csv', 1) || '-01', '%Y-%m-%d') AS DATE) AS source_month,
       VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge
FROM v WHERE reason IS NULL
