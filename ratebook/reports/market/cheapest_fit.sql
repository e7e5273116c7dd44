-- Per snapshot, region and need, the cheapest size that is sufficient.
SELECT
    run_timestamp, location, need_vcpus, need_memory_gb, need_gpus,
    count(*) AS candidate_count,
    first(name ORDER BY price, name) AS name,
    min(price) AS price
FROM @buyable_offers
JOIN (VALUES (2, 4, 0), (4, 16, 0), (8, 64, 0), (32, 128, 0), (8, 32, 1), (32, 128, 4))
    AS needs(need_vcpus, need_memory_gb, need_gpus)
    ON vcpus >= need_vcpus AND instance_memory >= need_memory_gb AND gpus >= need_gpus
GROUP BY ALL
