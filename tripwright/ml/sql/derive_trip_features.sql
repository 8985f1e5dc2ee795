-- Duration and pickup and drop-off hours of every extract row.
WITH f AS ({extract_features})
SELECT source_file, row_index, seconds AS duration, pickup_hour, dropoff_hour FROM f
