-- ML extracts over the newest version of every trip in place of the trip records.
WITH trip_records AS (
  SELECT * FROM trip_versions QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY version DESC) = 1
)
SELECT * FROM ({ml_extract_backfill})
