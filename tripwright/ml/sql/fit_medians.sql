-- Exact medians of improvement_surcharge and the derived duration.
WITH f AS ({extract_features})
SELECT 'improvement_surcharge' AS "column", CAST(median(improvement_surcharge) AS DOUBLE) AS median,
       COUNT(improvement_surcharge) AS n FROM f
UNION ALL
SELECT 'duration', CAST(median(seconds) AS DOUBLE), COUNT(seconds) FROM f
