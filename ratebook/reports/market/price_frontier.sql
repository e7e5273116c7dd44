-- The offers that no other beats, found by comparing each with all.
WITH buyable AS (
    SELECT run_timestamp, location, name, vcpus, instance_memory, gpus, price FROM @buyable_offers
)
SELECT own.*
FROM buyable AS own
ANTI JOIN buyable AS rival
    ON rival.run_timestamp = own.run_timestamp
    AND rival.location = own.location
    AND rival.vcpus >= own.vcpus
    AND rival.instance_memory >= own.instance_memory
    AND rival.gpus >= own.gpus
    AND rival.price <= own.price
    AND (rival.vcpus, rival.instance_memory, rival.gpus, rival.price)
        <> (own.vcpus, own.instance_memory, own.gpus, own.price)
