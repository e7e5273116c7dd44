-- Statistics of each offer's spot prices over the week up to each observation.
WITH observed AS @spot_observations
SELECT
    name, location, own.run_timestamp, own.spot_price,
    count(*) AS observation_count,
    avg(recent.spot_price) AS mean_price,
    stddev_samp(recent.spot_price) AS stddev_price,
    min(recent.spot_price) AS lowest_price,
    max(recent.spot_price) AS highest_price
FROM observed AS own
JOIN observed AS recent USING (name, location)
WHERE recent.run_timestamp <= own.run_timestamp
    AND recent.run_timestamp > own.run_timestamp - INTERVAL 168 HOURS
GROUP BY ALL
