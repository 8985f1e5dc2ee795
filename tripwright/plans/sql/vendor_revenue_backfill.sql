-- Vendor revenue for every run date from 2023-11-01 to 2024-04-30.
WITH dated AS ({trip_run_dates})
SELECT run_date, VendorID, day(run_date) AS day, month(run_date) AS month,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS total_amount
FROM dated
WHERE run_date BETWEEN DATE '2023-11-01' AND DATE '2024-04-30'
  AND VendorID IS NOT NULL
GROUP BY run_date, VendorID
