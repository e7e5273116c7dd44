-- The prices of announced runs that differ once the rows that landed after the manifest count too.
WITH cutoffs AS (
    SELECT run_ts, min(completed_at) AS cutoff FROM deliveries GROUP BY run_ts
), timely_records AS (
    SELECT sku_records.* FROM sku_records JOIN cutoffs USING (run_ts) WHERE landed_at <= cutoff
), timely_items AS (
    SELECT price_items.* FROM price_items JOIN cutoffs USING (run_ts) WHERE landed_at <= cutoff
), first_matrix AS (
    WITH sku_records AS (FROM timely_records), price_items AS (FROM timely_items)
    FROM @vm_price_matrix
), both_matrices AS (
    SELECT *, false AS is_final FROM first_matrix
    UNION ALL
    SELECT *, true FROM @vm_price_matrix WHERE run_timestamp IN (SELECT run_ts FROM cutoffs)
)
SELECT
    run_timestamp, name, location, instance_memory, vcpus, instance_storage, measure_name,
    max(price) FILTER (NOT is_final) AS old_price,
    max(price) FILTER (is_final) AS new_price,
    bool_and(is_final) AS is_new_row
FROM both_matrices UNPIVOT INCLUDE NULLS (price FOR measure_name IN (COLUMNS('^(linux|windows)_.*')))
GROUP BY ALL
HAVING old_price IS DISTINCT FROM new_price
