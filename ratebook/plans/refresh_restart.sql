-- The rows and rejects of the eight tables after a refresh, stopped or not.
WITH matrix AS @refresh_all, loaded AS (
    SELECT table_name, accepted FROM @stream_catalog_ingest
    UNION ALL
    SELECT 'rates', true FROM @load_rates
    UNION ALL
    SELECT 'rates', false FROM @page_item_rejects GROUP BY page_id, item_index
    UNION ALL
    SELECT unnest(['vm_pricing', 'vm_pricing_history']), true FROM matrix
    UNION ALL
    SELECT 'vm_pricing_history', true FROM vm_pricing_history WHERE run_timestamp <> '2025-02-22'
    UNION ALL
    SELECT unnest([
        'availabilitysets', 'snapshots', 'disks', 'hostgroups_hosts', 'virtualmachines', 'rates',
        'vm_pricing', 'vm_pricing_history'
    ]), NULL
)
SELECT
    table_name,
    count(*) FILTER (accepted) AS row_count,
    count(*) FILTER (NOT accepted) AS rejected_count
FROM loaded
GROUP BY table_name
