-- When each offer was first and last seen, and how often it came back after a pause.
WITH sightings AS (
    SELECT
        *,
        lag(run_timestamp) OVER (PARTITION BY name, location ORDER BY run_timestamp)
            <> previous_timestamp AS is_return,
        min(run_timestamp) OVER (PARTITION BY name) AS launched
    FROM @offers
    JOIN @snapshot_calendar USING (run_timestamp)
)
SELECT
    name,
    location,
    min(run_timestamp) AS first_seen,
    max(run_timestamp) AS last_seen,
    count(*) AS snapshot_count,
    count(*) FILTER (is_return) AS gap_count,
    first_seen > (SELECT min(run_timestamp) FROM vm_pricing_history) AS is_new,
    last_seen < (SELECT max(run_timestamp) FROM vm_pricing_history) AS is_withdrawn,
    (first_seen::date - launched::date)::int AS rollout_days
FROM sightings
GROUP BY name, location, launched
