-- Zone store items for 2024-01-28: the id adds the 0-based position by zone.
WITH act AS ({zone_daily_activity})
SELECT run_date, month, day, LocationID AS location, CAST(count AS DECIMAL(20, 0)) AS count,
       CAST(ROW_NUMBER() OVER (ORDER BY LocationID) - 1 + 100 * month + day AS VARCHAR) AS id
FROM act
