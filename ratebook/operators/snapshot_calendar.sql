-- Each snapshot with the times of the one before and the one after.
SELECT
    run_timestamp,
    lag(run_timestamp) OVER (ORDER BY run_timestamp) AS previous_timestamp,
    lead(run_timestamp) OVER (ORDER BY run_timestamp) AS next_timestamp
FROM vm_pricing_history
GROUP BY run_timestamp
