-- The addresses that a crawl expects and has no readable page for.
WITH landed AS @page_summaries, expected AS (
    SELECT crawl_id, start_url AS page_url, true AS is_start FROM price_crawls
    UNION
    SELECT crawl_id, next_link, false FROM landed WHERE next_link IS NOT NULL
)
SELECT
    crawl_id,
    page_url AS missing_url,
    bool_or(is_start) AS is_start,
    count(DISTINCT page_id) AS failed_fetches
FROM expected
LEFT JOIN landed USING (crawl_id, page_url)
GROUP BY crawl_id, page_url
HAVING bool_or(is_readable) IS NOT TRUE
