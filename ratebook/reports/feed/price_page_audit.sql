-- The status, item count and link of each landed page.
SELECT
    page_id,
    crawl_id,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN NOT is_readable THEN 'malformed'
        WHEN item_count = 0 THEN 'no_items'
        ELSE 'ok'
    END AS page_status,
    item_count,
    next_link,
    row_number() OVER (PARTITION BY crawl_id, page_url ORDER BY landed_at, page_id)::int AS fetch_no
FROM @page_summaries
