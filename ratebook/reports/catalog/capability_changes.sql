-- The capabilities of each VM offer that differ from its previous run.
WITH records AS (
    FROM sku_records
    WHERE resourcetype = 'virtualMachines' AND subscriptionid = 'sub-a' AND name <> 'null'
), entries AS (
    SELECT run_ts, name, location, capability, max(nullif(text, 'null')) AS text
    FROM @listings
    JOIN @capability_entries USING (record_id)
    WHERE location IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(run_ts) OVER (PARTITION BY name, location ORDER BY run_ts) AS previous_run
    FROM (SELECT DISTINCT run_ts, name, location FROM entries)
    QUALIFY previous_run IS NOT NULL
), earlier AS (
    SELECT steps.*, capability, text AS old_value
    FROM steps
    JOIN (SELECT * RENAME (run_ts AS previous_run) FROM entries) USING (previous_run, name, location)
), later AS (
    SELECT steps.*, capability, text AS new_value
    FROM steps
    JOIN entries USING (run_ts, name, location)
)
SELECT run_ts, name, location, capability, previous_run, old_value, new_value
FROM earlier
FULL JOIN later USING (run_ts, name, location, capability, previous_run)
WHERE capability IS NOT NULL AND old_value IS DISTINCT FROM new_value
