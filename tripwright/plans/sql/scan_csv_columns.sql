-- Vendor, pickup time and total of every data line reaching those three
-- header positions where the three fields parse; other fields unchecked.
WITH cells AS ({trip_csv_cells}),
lines AS (
  SELECT source_file, line_number, any_value(len(fields)) AS n_fields,
         any_value(header) IS NOT NULL AS has_header,
         bool_or(pos = 0) AS missing, max(pos) AS reach, bool_and(ok) AS all_ok,
         max(CASE WHEN name = 'VendorID' THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS VendorID,
         max(CASE WHEN name = 'tpep_pickup_datetime' THEN CAST(try_strptime(raw, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) AS tpep_pickup_datetime,
         max(CASE WHEN name = 'total_amount' THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS total_amount
  FROM cells
  WHERE name IN ('VendorID', 'tpep_pickup_datetime', 'total_amount')
  GROUP BY source_file, line_number
)
SELECT source_file, line_number, VendorID, tpep_pickup_datetime, total_amount
FROM lines WHERE has_header AND NOT missing AND n_fields >= reach AND all_ok
