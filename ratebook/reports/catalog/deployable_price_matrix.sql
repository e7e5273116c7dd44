-- The price matrix, with whether and in how many zones the subscription can deploy each offer.
WITH regions AS (
    SELECT
        run_ts, name, location,
        bool_or(is_usable) AS is_deployable,
        count(zone_name) FILTER (is_usable) AS usable_zones,
        min(reason_code) AS reason_code
    FROM @vm_zone_availability
    WHERE subscriptionid = 'sub-a'
    GROUP BY run_ts, name, location
)
SELECT matrix.*, is_deployable, usable_zones, reason_code
FROM @vm_price_matrix AS matrix
LEFT JOIN regions
    ON regions.run_ts = matrix.run_timestamp
    AND regions.name = matrix.name
    AND regions.location = lower(matrix.location)
