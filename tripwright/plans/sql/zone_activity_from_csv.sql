-- Zone activity for 2024-01-28 from the January raw file, in join form, over
-- lines whose pickup time and two zones parse.
WITH cells AS ({trip_csv_cells}),
lines AS (
  SELECT source_file, line_number, any_value(len(fields)) AS n_fields,
         any_value(header) IS NOT NULL AS has_header,
         bool_or(pos = 0) AS missing, max(pos) AS reach, bool_and(ok) AS all_ok,
         max(CASE WHEN name = 'tpep_pickup_datetime' THEN CAST(try_strptime(raw, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) AS pickup,
         max(CASE WHEN name = 'PULocationID' THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS PULocationID,
         max(CASE WHEN name = 'DOLocationID' THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS DOLocationID
  FROM cells
  WHERE name IN ('tpep_pickup_datetime', 'PULocationID', 'DOLocationID')
    AND source_file = 'yellow_tripdata_2024-01.csv'
  GROUP BY source_file, line_number
), sel AS (
  SELECT PULocationID, DOLocationID FROM lines
  WHERE has_header AND NOT missing AND n_fields >= reach AND all_ok AND day(pickup) = 28
), d AS (
  SELECT DOLocationID AS z, COUNT(*) AS c1 FROM sel WHERE DOLocationID IS NOT NULL GROUP BY 1
), p AS (
  SELECT PULocationID AS z, COUNT(*) AS c2 FROM sel WHERE PULocationID IS NOT NULL GROUP BY 1
), r AS (
  SELECT PULocationID AS z, COUNT(*) AS c3 FROM sel WHERE PULocationID = DOLocationID GROUP BY 1
)
SELECT DATE '2024-01-28' AS run_date, 28 AS day, z AS LocationID, c1 + c2 - c3 AS count, 1 AS month
FROM d JOIN p USING (z) JOIN r USING (z)
