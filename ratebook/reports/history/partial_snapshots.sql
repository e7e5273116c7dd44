-- Each snapshot's counts, against the median price count of the five before it.
WITH counts AS (
    SELECT
        run_timestamp,
        count(*) AS row_count,
        count(DISTINCT (name, location)) AS offer_count,
        sum(list_count([*COLUMNS('^(linux|windows)_')]))::bigint AS price_count
    FROM vm_pricing_history
    GROUP BY run_timestamp
)
SELECT
    *,
    median(price_count) OVER (ORDER BY run_timestamp ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
        AS usual_price_count,
    (10 * price_count < 9 * usual_price_count) IS TRUE AS is_partial
FROM counts
