SELECT 'missing_artifact' AS finding, model_path, version, model_group, status, NULL::BIGINT AS size_bytes
FROM model_runs
WHERE model_path NOT IN (SELECT path FROM model_artifacts)
UNION ALL
SELECT 'unnamed_artifact', path, NULL, NULL, NULL, sum(size_bytes)::BIGINT
FROM model_artifacts
WHERE path NOT IN (SELECT model_path FROM model_runs)
GROUP BY path
