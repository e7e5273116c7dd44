-- Each region's prices against the lowest of each size, as a geometric mean.
SELECT
    run_timestamp,
    location,
    count(*) AS size_count,
    count(*) FILTER (price = lowest) AS cheapest_count,
    geomean(price / lowest) AS price_index
FROM (
    SELECT *, min(price) OVER regions AS lowest
    FROM @offers
    WHERE price > 0
    WINDOW regions AS (PARTITION BY run_timestamp, name)
    QUALIFY count(*) OVER regions > 1
)
GROUP BY ALL
