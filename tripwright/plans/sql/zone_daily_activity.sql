-- Zone activity for 2024-01-28 in join form: drop-offs and pickups per zone,
-- inner-joined to round trips, touching = drop-offs + pickups - round trips.
WITH sel AS (
  SELECT PULocationID, DOLocationID FROM trip_records
  WHERE source_file = 'yellow_tripdata_2024-01.csv' AND day(tpep_pickup_datetime) = 28
), d AS (
  SELECT DOLocationID AS z, COUNT(*) AS c1 FROM sel WHERE DOLocationID IS NOT NULL GROUP BY 1
), p AS (
  SELECT PULocationID AS z, COUNT(*) AS c2 FROM sel WHERE PULocationID IS NOT NULL GROUP BY 1
), r AS (
  SELECT PULocationID AS z, COUNT(*) AS c3 FROM sel WHERE PULocationID = DOLocationID GROUP BY 1
)
SELECT DATE '2024-01-28' AS run_date, 28 AS day, z AS LocationID, c1 + c2 - c3 AS count, 1 AS month
FROM d JOIN p USING (z) JOIN r USING (z)
