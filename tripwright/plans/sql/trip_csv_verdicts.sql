-- Every non-blank data line with its typed trip columns and why it is rejected
-- (NULL when valid).
WITH cells AS ({trip_csv_cells}),
lines AS (
  SELECT source_file, line_number, any_value(line) AS line,
         any_value(len(fields)) AS n_fields, any_value(len(header)) AS n_header,
         bool_or(pos = 0) AS missing,
         arg_min(name, pos) FILTER (WHERE NOT ok) AS failed,
         max(CASE WHEN name = 'VendorID' AND ok THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS VendorID,
         max(CASE WHEN name = 'tpep_pickup_datetime' AND ok THEN CAST(try_strptime(raw, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) AS tpep_pickup_datetime,
         max(CASE WHEN name = 'tpep_dropoff_datetime' AND ok THEN CAST(try_strptime(raw, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) AS tpep_dropoff_datetime,
         max(CASE WHEN name = 'passenger_count' AND ok THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS passenger_count,
         max(CASE WHEN name = 'trip_distance' AND ok THEN TRY_CAST(raw AS DOUBLE) END) AS trip_distance,
         max(CASE WHEN name = 'RatecodeID' AND ok THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS RatecodeID,
         max(CASE WHEN name = 'store_and_fwd_flag' THEN raw END) AS store_and_fwd_flag,
         max(CASE WHEN name = 'PULocationID' AND ok THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS PULocationID,
         max(CASE WHEN name = 'DOLocationID' AND ok THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS DOLocationID,
         max(CASE WHEN name = 'payment_type' AND ok THEN TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) END) AS payment_type,
         max(CASE WHEN name = 'fare_amount' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS fare_amount,
         max(CASE WHEN name = 'extra' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS extra,
         max(CASE WHEN name = 'mta_tax' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS mta_tax,
         max(CASE WHEN name = 'tip_amount' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS tip_amount,
         max(CASE WHEN name = 'tolls_amount' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS tolls_amount,
         max(CASE WHEN name = 'improvement_surcharge' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS improvement_surcharge,
         max(CASE WHEN name = 'total_amount' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS total_amount,
         max(CASE WHEN name = 'congestion_surcharge' AND ok THEN TRY_CAST(raw AS DECIMAL(12, 2)) END) AS congestion_surcharge
  FROM cells GROUP BY source_file, line_number
)
SELECT *,
       CASE WHEN n_header IS NULL OR n_fields <> n_header THEN 'field_count'
            WHEN missing OR failed IS NOT NULL THEN 'bad_value' END AS reason
FROM lines
