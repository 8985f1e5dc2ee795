-- Distinct trip rows (all 19 columns, nulls equal) stored two or more times.
SELECT *, COUNT(*) AS copies
FROM trip_records
GROUP BY ALL
HAVING COUNT(*) >= 2
