-- Rejected data lines with the reason and the first failing column.
WITH v AS ({trip_csv_verdicts})
SELECT source_file, line_number, reason,
       CASE WHEN reason = 'bad_value' THEN failed END AS "column", line
FROM v WHERE reason IS NOT NULL
