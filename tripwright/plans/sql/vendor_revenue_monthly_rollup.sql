SELECT date_trunc('month', run_date)::DATE AS month, VendorID, count(*) AS trips,
       count(total_amount) AS trips_with_total,
       sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS total_amount
FROM ({trip_run_dates})
WHERE VendorID IS NOT NULL AND run_date BETWEEN DATE '2023-11-01' AND DATE '2024-04-30'
GROUP BY ALL
