-- The five sizes with the lowest price per unit of each resource, divided in whole numbers.
WITH scaled AS (
    SELECT
        *,
        replace(price::text, '.', '')::hugeint * 10000000000 AS ticks,
        unnest(['vcpu', 'memory_gb', 'gpu']) AS unit_kind,
        replace(unnest([vcpus, instance_memory, gpus])::decimal(24, 10)::text, '.', '')::hugeint
            AS units
    FROM @offers
), costs AS (
    SELECT
        *,
        (((2 * ticks + units) // (2 * units))::decimal(24) * 0.0000000001)::decimal(24, 10)
            AS unit_cost
    FROM scaled
    WHERE ticks > 0 AND units > 0
)
SELECT
    run_timestamp, location, unit_kind, row_number() OVER ranked::int AS cost_rank, name, unit_cost
FROM costs
WINDOW ranked AS (PARTITION BY run_timestamp, location, unit_kind ORDER BY unit_cost, name)
QUALIFY cost_rank <= 5
