WITH stored AS (
  SELECT source_file, strptime(source_file, '%Y_%m_%d_df.csv')::DATE AS run_date,
         * EXCLUDE (source_file, row_index, counts), sum(counts) AS old
  FROM (SELECT * FROM stored_extracts)
  GROUP BY ALL
),
recomputed AS (
  SELECT * EXCLUDE (counts), counts AS new FROM ({ml_extract_backfill})
  WHERE run_date IN (SELECT run_date FROM stored)
),
matched AS (
  SELECT run_date, old, new FROM stored FULL JOIN recomputed USING (
    run_date, day, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, PULocationID,
    DOLocationID, improvement_surcharge, total_amount, congestion_surcharge, month)
)
SELECT strftime(run_date, '%Y_%m_%d_df.csv') AS source_file, run_date,
       count(old) AS stored_rows, count(new) AS recomputed_rows,
       count(*) FILTER (old = new) AS same_rows, count(*) FILTER (old <> new) AS changed_counts,
       count(*) FILTER (new IS NULL) AS only_stored, count(*) FILTER (old IS NULL) AS only_recomputed
FROM matched
GROUP BY run_date
