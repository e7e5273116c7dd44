-- The offers whose vCPUs, memory and price are all positive.
FROM @offers
WHERE vcpus > 0 AND instance_memory > 0 AND price > 0
