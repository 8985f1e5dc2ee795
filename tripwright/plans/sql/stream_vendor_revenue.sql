-- Vendor revenue for every run date of every stored trip (the whole span).
WITH dated AS ({trip_run_dates})
SELECT run_date, VendorID, day(run_date) AS day, month(run_date) AS month,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS total_amount
FROM dated
WHERE run_date IS NOT NULL AND VendorID IS NOT NULL
GROUP BY run_date, VendorID
