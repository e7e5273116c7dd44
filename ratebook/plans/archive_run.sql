-- The rows that the landed run adds to each table of the archive.
WITH quarantined AS (
    SELECT DISTINCT page_id, item_index FROM @page_item_rejects
    WHERE reason = 'unreadable' AND field_name <> 'effective_start_date'
)
SELECT 'sku_records' AS table_name, count(*) AS row_count FROM @export_records
UNION ALL
SELECT 'price_items', coalesce(sum(item_count), 0)::bigint - (SELECT count(*) FROM quarantined)
FROM @page_summaries
UNION ALL
SELECT 'deliveries', count(*)
WHERE (SELECT bool_and(try(json_type(body)) IS NOT DISTINCT FROM 'ARRAY') FROM sku_exports)
    AND EXISTS (FROM price_pages) AND NOT EXISTS @page_chain_check
