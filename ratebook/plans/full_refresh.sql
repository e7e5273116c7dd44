-- The rates of the latest run that a manifest announced.
FROM @normalize_rates
WHERE run_timestamp = (SELECT max(run_ts) FROM deliveries)
