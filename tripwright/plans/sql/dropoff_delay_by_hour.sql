WITH timed AS (
  SELECT PULocationID, DOLocationID, hour(tpep_pickup_datetime)::INT AS pickup_hour,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)::DOUBLE AS seconds
  FROM trip_records
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), delayed AS (
  SELECT PULocationID, pickup_hour, seconds - median(seconds) OVER (PARTITION BY PULocationID, DOLocationID) AS delay
  FROM timed
)
SELECT PULocationID, pickup_hour, count(*) AS trips, quantile_cont(delay, 0.5)::DOUBLE AS median_delay,
       count(*) FILTER (delay > 0) AS slower_trips
FROM delayed
GROUP BY ALL
