-- Rows of the February 2024 file, tagged with their source month.
SELECT *, DATE '2024-02-01' AS source_month
FROM trip_records
WHERE source_file = 'yellow_tripdata_2024-02.csv'
