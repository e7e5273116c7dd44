-- Each dedicated host with the VM sizes of its family and region that fit on it.
WITH records AS (
    FROM sku_records WHERE subscriptionid = 'sub-a' AND name <> 'null' AND family <> 'null'
), machines AS (
    SELECT run_ts, resourcetype, location, family, name, max(as_int) AS vcpus
    FROM @listings
    JOIN @capability_values USING (record_id)
    WHERE capability = 'vCPUs' AND occurrences = 1 AND as_int > 0
    GROUP BY ALL
)
SELECT
    run_ts, location, family,
    host.name AS host_name,
    vm.name AS vm_name,
    host.vcpus // vm.vcpus AS vms_per_host,
    host.vcpus % vm.vcpus AS spare_vcpus
FROM (FROM machines WHERE resourcetype = 'hostGroups/hosts') AS host
JOIN (FROM machines WHERE resourcetype = 'virtualMachines') AS vm USING (run_ts, location, family)
WHERE vm.vcpus <= host.vcpus
