-- The periods in which an offer was listed without a break at the same on-demand prices.
WITH marked AS (
    SELECT
        *,
        lag(run_timestamp) OVER series IS DISTINCT FROM previous_timestamp
            OR lag(linux_on_demand_cost) OVER series IS DISTINCT FROM linux_on_demand_cost
            OR lag(windows_on_demand_cost) OVER series IS DISTINCT FROM windows_on_demand_cost
            AS opens_period
    FROM @offers
    JOIN @snapshot_calendar USING (run_timestamp)
    WINDOW series AS (PARTITION BY name, location ORDER BY run_timestamp)
), numbered AS (
    SELECT
        *,
        sum(opens_period::int) OVER (PARTITION BY name, location ORDER BY run_timestamp) AS period
    FROM marked
)
SELECT
    name,
    location,
    min(run_timestamp) AS valid_from,
    last(next_timestamp ORDER BY run_timestamp) AS valid_to,
    count(*) AS snapshot_count,
    linux_on_demand_cost,
    windows_on_demand_cost
FROM numbered
GROUP BY name, location, period, linux_on_demand_cost, windows_on_demand_cost
