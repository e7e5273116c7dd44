-- Streaming the pages gives what loading them at once gives.
FROM @load_rates
