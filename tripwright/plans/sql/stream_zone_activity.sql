-- Touching trips and round trips per run date and zone, every touched zone.
WITH dated AS ({trip_run_dates}),
ends AS (
  SELECT run_date, PULocationID, DOLocationID, PULocationID AS z FROM dated
  WHERE run_date IS NOT NULL AND PULocationID IS NOT NULL
  UNION ALL
  SELECT run_date, PULocationID, DOLocationID, DOLocationID AS z FROM dated
  WHERE run_date IS NOT NULL AND DOLocationID IS NOT NULL
    AND (PULocationID IS NULL OR PULocationID <> DOLocationID)
)
SELECT run_date, z AS LocationID, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE PULocationID = z AND DOLocationID = z) AS round_trips
FROM ends GROUP BY run_date, z
