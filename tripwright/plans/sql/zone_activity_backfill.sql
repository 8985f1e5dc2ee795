-- Zone activity for every run date from 2023-11-01 to 2024-04-30, join form.
WITH dated AS ({trip_run_dates}),
sel AS (
  SELECT run_date, PULocationID, DOLocationID FROM dated
  WHERE run_date BETWEEN DATE '2023-11-01' AND DATE '2024-04-30'
), d AS (
  SELECT run_date, DOLocationID AS z, COUNT(*) AS c1 FROM sel WHERE DOLocationID IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT run_date, PULocationID AS z, COUNT(*) AS c2 FROM sel WHERE PULocationID IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT run_date, PULocationID AS z, COUNT(*) AS c3 FROM sel WHERE PULocationID = DOLocationID GROUP BY 1, 2
)
SELECT run_date, day(run_date) AS day, z AS LocationID, c1 + c2 - c3 AS count, month(run_date) AS month
FROM d JOIN p USING (run_date, z) JOIN r USING (run_date, z)
