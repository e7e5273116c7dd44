-- The price matrix of every run that a manifest announced.
FROM @vm_price_matrix
WHERE run_timestamp IN (SELECT run_ts FROM deliveries)
