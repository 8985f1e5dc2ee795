-- Stored extract rows with parsed timestamps, hours and duration in seconds.
SELECT *, hour(pickup) AS pickup_hour, hour(dropoff) AS dropoff_hour,
       CAST(epoch(dropoff) - epoch(pickup) AS DOUBLE) AS seconds
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff
  FROM extract_rows
)
