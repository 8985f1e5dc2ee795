-- Mean and population deviation after filling nulls with the median.
WITH f AS ({extract_features}),
filled AS (
  SELECT COALESCE(improvement_surcharge, (SELECT median(improvement_surcharge) FROM f)) AS a,
         COALESCE(seconds, (SELECT median(seconds) FROM f)) AS b
  FROM f
)
SELECT 'improvement_surcharge' AS "column", avg(a) AS mean, stddev_pop(a) AS std,
       CASE WHEN stddev_pop(a) = 0 OR stddev_pop(a) IS NULL THEN 1.0 ELSE stddev_pop(a) END AS scale FROM filled
UNION ALL
SELECT 'duration', avg(b), stddev_pop(b),
       CASE WHEN stddev_pop(b) = 0 OR stddev_pop(b) IS NULL THEN 1.0 ELSE stddev_pop(b) END FROM filled
