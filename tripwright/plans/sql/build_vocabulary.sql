-- The 2,000 most frequent lower-cased terms (runs of two or more letters,
-- digits or underscores) of all messages, numbered in term order.
WITH t AS (
  SELECT lower(unnest(regexp_extract_all(sms, '[\p{L}\p{Nd}_]{2,}'))) AS term
  FROM sms_messages WHERE sms IS NOT NULL
), c AS (
  SELECT term, COUNT(*) AS count FROM t GROUP BY term
), top AS (
  SELECT * FROM c ORDER BY count DESC, term ASC LIMIT 2000
)
SELECT term, CAST(ROW_NUMBER() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, count
FROM top
