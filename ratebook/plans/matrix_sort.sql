-- Every history row with its rank in its snapshot, by location and then name.
SELECT rank() OVER (PARTITION BY run_timestamp ORDER BY location, name) AS sheet_rank, *
FROM vm_pricing_history
