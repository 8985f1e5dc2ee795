-- Runs whose test MSE is at most 40000.
SELECT * FROM model_runs WHERE mse IS NOT NULL AND mse <= 40000.0
