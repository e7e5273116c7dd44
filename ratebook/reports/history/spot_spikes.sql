-- The spot prices above 1.5 times the median of the seven before, and when they subsided.
WITH observed AS @spot_observations, spikes AS (
    SELECT *, quantile_disc(spot_price, 0.5) OVER earlier AS baseline_price
    FROM observed
    WINDOW earlier AS (
        PARTITION BY name, location ORDER BY run_timestamp ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 7 AND spot_price > 1.5 * baseline_price
)
SELECT *, (
    SELECT min(later.run_timestamp)
    FROM observed AS later
    WHERE later.name = spikes.name
        AND later.location = spikes.location
        AND later.run_timestamp > spikes.run_timestamp
        AND later.spot_price <= 1.5 * spikes.baseline_price
) AS recovered_at
FROM spikes
