SELECT PULocationID, DOLocationID, count(*) AS trips,
       quantile_cont(seconds, 0.5)::DOUBLE AS median_duration,
       quantile_cont(seconds, 0.9)::DOUBLE AS p90_duration
FROM (
  SELECT PULocationID, DOLocationID,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)::DOUBLE AS seconds
  FROM trip_records
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
GROUP BY ALL
