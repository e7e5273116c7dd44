-- Each offer in each snapshot, with the highest value of every column among its rows.
SELECT
    name,
    location,
    run_timestamp,
    max(vcpus) AS vcpus,
    max(instance_memory) AS instance_memory,
    coalesce(max(instance_storage), 0) AS gpus,
    max(linux_on_demand_cost) AS price,
    max(COLUMNS('^(linux|windows)_'))
FROM vm_pricing_history
GROUP BY name, location, run_timestamp
