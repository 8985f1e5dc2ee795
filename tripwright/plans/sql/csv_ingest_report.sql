-- Per raw file: all lines, header, blank, valid and rejected lines, extra header columns.
WITH v AS ({trip_csv_verdicts}),
kinds AS (
  SELECT source_file, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE line_number = 1) AS header_lines,
         COUNT(*) FILTER (WHERE line_number <> 1 AND regexp_matches(line, '^\s*$')) AS blank_lines
  FROM trip_csv_lines GROUP BY source_file
), verdicts AS (
  SELECT source_file, COUNT(*) FILTER (WHERE reason IS NULL) AS valid_lines,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
  FROM v GROUP BY source_file
), extras AS (
  SELECT source_file,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda x: x NOT IN ('VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
                          'passenger_count', 'trip_distance', 'RatecodeID', 'store_and_fwd_flag',
                          'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'extra',
                          'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
                          'total_amount', 'congestion_surcharge')))) AS extra_columns
  FROM trip_csv_lines WHERE line_number = 1
)
SELECT k.source_file, lines, header_lines, blank_lines,
       COALESCE(valid_lines, 0) AS valid_lines, COALESCE(rejected_lines, 0) AS rejected_lines,
       COALESCE(extra_columns, []) AS extra_columns
FROM kinds k LEFT JOIN verdicts USING (source_file) LEFT JOIN extras USING (source_file)
