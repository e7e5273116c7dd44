-- Every change of a measure from one known value to the next.
SELECT
    name, location, measure_name, run_timestamp,
    lag(run_timestamp) OVER series AS previous_timestamp,
    lag(cost) OVER series AS old_price,
    cost AS new_price,
    (new_price - old_price) / nullif(old_price, 0) AS relative_change
FROM @offers
UNPIVOT (cost FOR measure_name IN (COLUMNS('^(linux|windows)_')))
WINDOW series AS (PARTITION BY name, location, measure_name ORDER BY run_timestamp)
QUALIFY old_price <> new_price
