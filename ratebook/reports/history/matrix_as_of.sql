-- Each offer's last prices up to each of four moments.
SELECT
    as_of, name, location, run_timestamp,
    run_timestamp < max(run_timestamp) OVER (PARTITION BY as_of) AS is_stale,
    COLUMNS('^(linux|windows)_')
FROM @offers
JOIN (
    SELECT unnest(['2025-01-17', '2025-02-01', '2025-02-05', '2025-02-15'])::date + time '12:00:00'
) AS moments(as_of) ON run_timestamp <= as_of
QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY as_of, name, location)
