-- The stored history, with one snapshot of every run that a manifest announced.
FROM vm_pricing_history WHERE run_timestamp NOT IN (SELECT run_ts FROM deliveries)
UNION ALL
FROM @stream_price_history
