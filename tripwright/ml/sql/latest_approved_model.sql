-- Per model group, the newest run whose status is exactly Approved.
SELECT model_group, version, created_at, mse, model_path
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_group ORDER BY created_at DESC, version DESC) AS r
  FROM model_runs WHERE status = 'Approved'
) WHERE r = 1
