-- Vendor store items for 2024-01-28: the id adds the 0-based position by vendor.
WITH rev AS ({vendor_daily_revenue})
SELECT run_date, VendorID AS vendorid, day, month,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 18)) AS total_amount,
       CAST(ROW_NUMBER() OVER (ORDER BY VendorID) - 1 + 100 * month + day + 1000 * VendorID AS VARCHAR) AS id
FROM rev
