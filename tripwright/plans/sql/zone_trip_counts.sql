-- Drop-offs, pickups, round trips and touching trips per zone on 2024-01-28.
WITH sel AS (
  SELECT PULocationID, DOLocationID FROM trip_records
  WHERE source_file = 'yellow_tripdata_2024-01.csv' AND day(tpep_pickup_datetime) = 28
), zones AS (
  SELECT PULocationID AS z FROM sel WHERE PULocationID IS NOT NULL
  UNION SELECT DOLocationID FROM sel WHERE DOLocationID IS NOT NULL
)
SELECT DATE '2024-01-28' AS run_date, z AS LocationID,
       (SELECT COUNT(*) FROM sel WHERE DOLocationID = z) AS dropoffs,
       (SELECT COUNT(*) FROM sel WHERE PULocationID = z) AS pickups,
       (SELECT COUNT(*) FROM sel WHERE PULocationID = z AND DOLocationID = z) AS round_trips,
       (SELECT COUNT(*) FROM sel WHERE PULocationID = z OR DOLocationID = z) AS touching
FROM zones
