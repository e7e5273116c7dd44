-- The distinct rows of each day's last snapshot.
SELECT DISTINCT run_timestamp::date AS snapshot_date, *
FROM vm_pricing_history
QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY run_timestamp::date)
