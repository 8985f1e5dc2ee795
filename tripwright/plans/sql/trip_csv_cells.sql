-- One row per data line and trip column: the trimmed field bound by header
-- name, and whether it parses as the column's type.
WITH hdr AS (
  SELECT source_file,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS header
  FROM trip_csv_lines WHERE line_number = 1
), data AS (
  SELECT l.source_file, l.line_number, l.line,
         list_transform(string_split(l.line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields,
         h.header
  FROM trip_csv_lines l LEFT JOIN hdr h ON l.source_file = h.source_file
  WHERE l.line_number <> 1 AND NOT regexp_matches(l.line, '^\s*$')
), cells AS (
  SELECT source_file, line_number, line, fields, header, c.name AS name, c.kind AS kind,
         COALESCE(list_position(header, c.name), 0) AS pos
  FROM (
    SELECT *, unnest([
      {'name': 'VendorID', 'kind': 'int'},
      {'name': 'tpep_pickup_datetime', 'kind': 'ts'},
      {'name': 'tpep_dropoff_datetime', 'kind': 'ts'},
      {'name': 'passenger_count', 'kind': 'int'},
      {'name': 'trip_distance', 'kind': 'double'},
      {'name': 'RatecodeID', 'kind': 'int'},
      {'name': 'store_and_fwd_flag', 'kind': 'text'},
      {'name': 'PULocationID', 'kind': 'int'},
      {'name': 'DOLocationID', 'kind': 'int'},
      {'name': 'payment_type', 'kind': 'int'},
      {'name': 'fare_amount', 'kind': 'money'},
      {'name': 'extra', 'kind': 'money'},
      {'name': 'mta_tax', 'kind': 'money'},
      {'name': 'tip_amount', 'kind': 'money'},
      {'name': 'tolls_amount', 'kind': 'money'},
      {'name': 'improvement_surcharge', 'kind': 'money'},
      {'name': 'total_amount', 'kind': 'money'},
      {'name': 'congestion_surcharge', 'kind': 'money'}
    ]) AS c FROM data
  )
), valued AS (
  SELECT *, CASE WHEN pos > 0 AND pos <= len(fields) THEN NULLIF(fields[pos], '') END AS raw
  FROM cells
)
SELECT *,
       raw IS NULL OR CASE kind
         WHEN 'int' THEN regexp_full_match(raw, '-?[0-9]+(\.0+)?')
                         AND TRY_CAST(regexp_extract(raw, '^(-?[0-9]+)', 1) AS INTEGER) IS NOT NULL
         WHEN 'double' THEN regexp_full_match(raw, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         WHEN 'money' THEN regexp_full_match(raw, '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
                           AND TRY_CAST(raw AS DECIMAL(12, 2)) IS NOT NULL
         WHEN 'ts' THEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(raw, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         ELSE true END AS ok
FROM valued
