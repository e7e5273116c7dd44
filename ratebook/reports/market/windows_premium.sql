-- What Windows adds per vCPU and hour to each size, over its regions.
SELECT
    run_timestamp,
    name,
    count(*) AS location_count,
    min(premium) AS min_premium,
    avg(premium) AS mean_premium,
    max(premium) AS max_premium
FROM (
    SELECT *, (windows_on_demand_cost - linux_on_demand_cost) / vcpus AS premium
    FROM @offers
    WHERE vcpus > 0 AND linux_on_demand_cost > 0 AND windows_on_demand_cost > 0
)
GROUP BY ALL
