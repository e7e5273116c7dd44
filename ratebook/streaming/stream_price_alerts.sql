-- The spot prices that are at most 95% of their offer's lowest before.
SELECT *, min(spot_price) OVER earlier AS previous_low
FROM @spot_observations
WINDOW earlier AS (
    PARTITION BY name, location ORDER BY run_timestamp
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY spot_price <= 0.95 * previous_low
