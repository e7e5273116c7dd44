-- Per run and region, the VM sizes with each feature.
WITH records AS (
    FROM sku_records WHERE resourcetype = 'virtualMachines' AND name <> 'null'
)
SELECT
    run_ts,
    lower(location) AS location,
    count(DISTINCT name) AS size_count,
    count(DISTINCT name) FILTER (capability = 'GPUs' AND as_int > 0) AS gpu_sizes,
    count(DISTINCT name) FILTER (capability = 'CpuArchitectureType' AND as_string = 'Arm64')
        AS arm_sizes,
    count(DISTINCT name) FILTER (capability = 'RdmaEnabled' AND as_boolean) AS rdma_sizes,
    count(DISTINCT name) FILTER (capability = 'PremiumIO' AND as_boolean) AS premium_sizes,
    count(DISTINCT name) FILTER (capability = 'ConfidentialComputingType' AND as_string IS NOT NULL)
        AS confidential_sizes,
    max(as_int) FILTER (capability = 'vCPUs') AS max_vcpus,
    max(as_decimal) FILTER (capability = 'MemoryGB') AS max_memory_gb
FROM @listings
LEFT JOIN (FROM @capability_values WHERE occurrences = 1) USING (record_id)
WHERE location IS NOT NULL
GROUP BY ALL
