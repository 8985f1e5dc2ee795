-- Sorted distinct levels of each categorical input and their 0-based slots.
WITH f AS ({extract_features}),
cells AS (
  SELECT 'day' AS "column", day AS value FROM f
  UNION ALL SELECT 'PULocationID', PULocationID FROM f
  UNION ALL SELECT 'DOLocationID', DOLocationID FROM f
  UNION ALL SELECT 'month', month FROM f
  UNION ALL SELECT 'pickup_hour', CAST(pickup_hour AS INTEGER) FROM f
  UNION ALL SELECT 'dropoff_hour', CAST(dropoff_hour AS INTEGER) FROM f
), levels AS (SELECT DISTINCT "column", value FROM cells WHERE value IS NOT NULL)
SELECT "column", CAST(value AS INTEGER) AS value,
       CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS slot
FROM levels
