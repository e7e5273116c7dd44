-- Each crawl walked from its start, one link at a time.
WITH RECURSIVE counted AS (
    SELECT page_id, crawl_id, page_url, next_link
    FROM @page_summaries
    WHERE is_readable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY crawl_id, page_url)
), walk AS (
    SELECT page_id, counted.crawl_id, next_link, [page_url] AS visited
    FROM counted
    JOIN price_crawls ON price_crawls.crawl_id = counted.crawl_id AND start_url = page_url
    UNION ALL
    SELECT counted.page_id, counted.crawl_id, counted.next_link, list_append(visited, page_url)
    FROM walk
    JOIN counted ON counted.crawl_id = walk.crawl_id AND page_url = walk.next_link
    WHERE NOT list_contains(visited, page_url)
)
SELECT
    page_id,
    counted.crawl_id,
    len(visited) - 1 AS page_no,
    CASE
        WHEN visited IS NULL THEN NULL
        WHEN len(visited) < max(len(visited)) OVER (PARTITION BY counted.crawl_id) THEN NULL
        WHEN counted.next_link IS NULL THEN 'complete'
        WHEN list_contains(visited, counted.next_link) THEN 'loop'
        ELSE 'broken'
    END AS chain_end
FROM counted
LEFT JOIN walk USING (page_id)
