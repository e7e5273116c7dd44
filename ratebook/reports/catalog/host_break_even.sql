-- For each host and VM size that fits on it, the fewest VMs that cost as much on demand as the host.
WITH hosts AS (
    SELECT
        run_timestamp AS run_ts, arm_region_name AS location, arm_sku_name AS host_name,
        max(unit_price) AS host_price
    FROM @normalize_rates
    WHERE type = 'Consumption'
    GROUP BY 1, 2, 3
), vms AS (
    SELECT DISTINCT run_timestamp AS run_ts, location, name AS vm_name, linux_on_demand_cost AS vm_price
    FROM @vm_price_matrix
)
SELECT
    run_ts, location, family, host_name, vm_name, vms_per_host, host_price, vm_price,
    host_price::double / vms_per_host AS full_host_cost_per_vm,
    (
        SELECT min(n)::int
        FROM unnest(list_transform([-1, 0, 1], lambda step: try(ceil(host_price / vm_price)::int + step)))
            AS near(n)
        WHERE n BETWEEN 1 AND vms_per_host AND n * vm_price >= host_price
    ) AS break_even_vms
FROM @host_packing
JOIN hosts USING (run_ts, location, host_name)
JOIN vms USING (run_ts, location, vm_name)
WHERE host_price > 0 AND vm_price > 0
