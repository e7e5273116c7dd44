-- The price matrix of the relations `records` and `rates`.
WITH vms AS (
    SELECT
        name,
        location,
        max(as_decimal) FILTER (capability = 'MemoryGB') AS instance_memory,
        max(as_int) FILTER (capability = 'vCPUs') AS vcpus,
        max(as_int::decimal(24, 10)) FILTER (capability = 'GPUs') AS instance_storage,
        run_timestamp
    FROM @accepted_records
    LEFT JOIN @capability_values USING (record_id)
    WHERE resourcetype = 'virtualMachines'
    GROUP BY record_id, name, location, run_timestamp
), priced AS (
    SELECT DISTINCT run_timestamp, arm_sku_name AS name, arm_region_name AS location FROM rates
)
SELECT
    name, location, instance_memory, vcpus, instance_storage,
    max(price) FILTER (measure_name = 'linux_on_demand_cost') AS linux_on_demand_cost,
    max(price) FILTER (measure_name = 'linux_savings_price_1_year') AS linux_savings_price_1_year,
    max(price) FILTER (measure_name = 'linux_savings_price_3_years')
        AS linux_savings_price_3_years,
    max(price) FILTER (measure_name = 'linux_reservation_1_year') AS linux_reservation_1_year,
    max(price) FILTER (measure_name = 'linux_reservation_3_years') AS linux_reservation_3_years,
    max(price) FILTER (measure_name = 'linux_spot_cost') AS linux_spot_cost,
    max(price) FILTER (measure_name = 'windows_on_demand_cost') AS windows_on_demand_cost,
    max(price) FILTER (measure_name = 'windows_savings_price_1_year')
        AS windows_savings_price_1_year,
    max(price) FILTER (measure_name = 'windows_savings_price_3_years')
        AS windows_savings_price_3_years,
    max(price) FILTER (measure_name = 'windows_reservation_1_year') AS windows_reservation_1_year,
    max(price) FILTER (measure_name = 'windows_reservation_3_years')
        AS windows_reservation_3_years,
    max(price) FILTER (measure_name = 'windows_spot_cost') AS windows_spot_cost,
    run_timestamp
FROM vms
JOIN priced USING (run_timestamp, name, location)
LEFT JOIN @measure_quotes USING (run_timestamp, name, location)
GROUP BY ALL
