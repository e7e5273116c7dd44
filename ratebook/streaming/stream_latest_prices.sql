-- Each offer's prices in the last snapshot that has it.
SELECT name, location, run_timestamp, COLUMNS('^(linux|windows)_')
FROM @offers
QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY name, location)
