-- The typed VM table, from the archived records that can be loaded.
WITH records AS (FROM sku_records WHERE resourcetype = 'virtualMachines')
SELECT
    record_id,
    apiversions,
    max(as_boolean) FILTER (capability = 'LowPriorityCapable') AS lowprioritycapable,
    max(as_decimal) FILTER (capability = 'MemoryGB') AS memorygb,
    max(as_int) FILTER (capability = 'vCPUsAvailable') AS vcpusavailable,
    max(as_boolean) FILTER (capability = 'CapacityReservationSupported')
        AS capacityreservationsupported,
    max(as_decimal) FILTER (capability = 'CachedDiskBytes') AS cacheddiskbytes,
    max(as_string) FILTER (capability = 'HyperVGenerations') AS hypervgenerations,
    max(as_int) FILTER (capability = 'vCPUsPerCore') AS vcpuspercore,
    max(as_int) FILTER (capability = 'MaxDataDiskCount') AS maxdatadiskcount,
    max(as_boolean) FILTER (capability = 'RdmaEnabled') AS rdmaenabled,
    max(as_int) FILTER (capability = 'CombinedTempDiskAndCachedIOPS')
        AS combinedtempdiskandcachediops,
    max(as_boolean) FILTER (capability = 'UltraSSDAvailable') AS ultrassdavailable,
    max(as_string) FILTER (capability = 'VMDeploymentTypes') AS vmdeploymenttypes,
    max(as_decimal) FILTER (capability = 'CombinedTempDiskAndCachedReadBytesPerSecond')
        AS combinedtempdiskandcachedreadbytespersecond,
    max(as_date) FILTER (capability = 'RetirementDateUtc') AS retirementdateutc,
    max(as_int) FILTER (capability = 'OSVhdSizeMB') AS osvhdsizemb,
    max(as_int) FILTER (capability = 'MaxResourceVolumeMB') AS maxresourcevolumemb,
    max(as_boolean) FILTER (capability = 'TrustedLaunchDisabled') AS trustedlaunchdisabled,
    max(as_int) FILTER (capability = 'MaxWriteAcceleratorDisksAllowed')
        AS maxwriteacceleratordisksallowed,
    max(as_string) FILTER (capability = 'ParentSize') AS parentsize,
    max(as_int) FILTER (capability = 'NvmeSizePerDiskInMiB') AS nvmesizeperdiskinmib,
    max(as_int) FILTER (capability = 'NvmeDiskSizeInMiB') AS nvmedisksizeinmib,
    max(as_string) FILTER (capability = 'CpuArchitectureType') AS cpuarchitecturetype,
    max(as_int) FILTER (capability = 'UncachedDiskIOPS') AS uncacheddiskiops,
    max(as_int) FILTER (capability = 'vCPUs') AS vcpus,
    max(as_boolean) FILTER (capability = 'PremiumIO') AS premiumio,
    max(as_string) FILTER (capability = 'SupportedEphemeralOSDiskPlacements')
        AS supportedephemeralosdiskplacements,
    max(as_string) FILTER (capability = 'ConfidentialComputingType') AS confidentialcomputingtype,
    max(as_string) FILTER (capability = 'DiskControllerTypes') AS diskcontrollertypes,
    max(as_int) FILTER (capability = 'ACUs') AS acus,
    max(as_boolean) FILTER (capability = 'MemoryPreservingMaintenanceSupported')
        AS memorypreservingmaintenancesupported,
    max(as_boolean) FILTER (capability = 'EncryptionAtHostSupported') AS encryptionathostsupported,
    first(as_int ORDER BY capability DESC)
        FILTER (capability IN ('MaxNetworkInterfaces', 'MaxNetworkInterfaceS'))
        AS maxnetworkinterfaces,
    max(as_boolean) FILTER (capability = 'HibernationSupported') AS hibernationsupported,
    max(as_decimal) FILTER (capability = 'UncachedDiskBytesPerSecond')
        AS uncacheddiskbytespersecond,
    max(as_boolean) FILTER (capability = 'EphemeralOSDiskSupported') AS ephemeralosdisksupported,
    max(as_int) FILTER (capability = 'GPUs') AS gpus,
    max(as_boolean) FILTER (capability = 'AcceleratedNetworkingEnabled')
        AS acceleratednetworkingenabled,
    max(as_decimal) FILTER (capability = 'CombinedTempDiskAndCachedWriteBytesPerSecond')
        AS combinedtempdiskandcachedwritebytespersecond,
    capacity, costs, family, kind, locationinfo, location AS locations,
    name, resourcetype, restrictions, size, tier, run_timestamp
FROM @accepted_records
LEFT JOIN @capability_values USING (record_id)
GROUP BY ALL
