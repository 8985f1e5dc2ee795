-- Most frequent value of each categorical input, smallest on ties.
WITH f AS ({extract_features}),
cells AS (
  SELECT 'day' AS "column", day AS value FROM f
  UNION ALL SELECT 'PULocationID', PULocationID FROM f
  UNION ALL SELECT 'DOLocationID', DOLocationID FROM f
  UNION ALL SELECT 'month', month FROM f
  UNION ALL SELECT 'pickup_hour', CAST(pickup_hour AS INTEGER) FROM f
  UNION ALL SELECT 'dropoff_hour', CAST(dropoff_hour AS INTEGER) FROM f
), counted AS (
  SELECT "column", value, COUNT(*) AS frequency FROM cells WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY frequency DESC, value ASC) AS r FROM counted
)
SELECT "column", CAST(value AS INTEGER) AS mode, frequency FROM ranked WHERE r = 1
