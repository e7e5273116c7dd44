-- Each region's price level, linked from snapshot to snapshot over the offers priced in both.
WITH priced AS (
    SELECT location, run_timestamp, name, price FROM @offers WHERE price > 0
), steps AS (
    SELECT *, lag(run_timestamp) OVER (PARTITION BY location ORDER BY run_timestamp) AS previous
    FROM (SELECT DISTINCT location, run_timestamp FROM priced)
), links AS (
    SELECT
        location,
        run_timestamp,
        count(old_price) AS matched_count,
        coalesce(geomean(price / old_price), 1) AS link_ratio
    FROM steps
    JOIN priced USING (location, run_timestamp)
    LEFT JOIN priced AS earlier(location, previous, name, old_price)
        USING (location, previous, name)
    GROUP BY ALL
)
SELECT
    *, 100 * product(link_ratio) OVER (PARTITION BY location ORDER BY run_timestamp) AS price_index
FROM links
