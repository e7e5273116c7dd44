-- Every day of each offer's spot series, with the last observation up to that day.
WITH observed AS @spot_observations, days AS (
    SELECT
        name,
        location,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::date AS price_date
    FROM (
        SELECT name, location, min(run_timestamp)::date, max(run_timestamp)::date
        FROM observed
        GROUP BY ALL
    ) AS spans(name, location, first_day, last_day)
)
SELECT
    name, location, price_date,
    arg_max(spot_price, run_timestamp) AS spot_price,
    (price_date - max(run_timestamp)::date)::int AS age_days
FROM days
JOIN observed USING (name, location)
WHERE run_timestamp::date <= price_date
GROUP BY name, location, price_date
