-- The capabilities that have a column, by resource type, with the type of their values.
SELECT resourcetype, kind, unnest(names) AS capability
FROM (VALUES
    ('availabilitySets', 'int', [
        'MaximumPlatformFaultDomainCount'
    ]),
    ('disks', 'int', [
        'MinIopsPerGiBReadOnly', 'MaxIOpsReadWrite', 'MaxZonalFaultDomainCount',
        'BurstCreditBucketSizeInIO', 'MaxBurstBandwidthMBps', 'MaxSizeGiB',
        'MaxIopsPerGiBReadWrite', 'MinIopsReadOnly', 'MaxIOps', 'MinIOpsReadWrite',
        'MinBandwidthMBps', 'MaxBandwidthMBpsReadOnly', 'MinIopsPerGiBReadWrite', 'MinIOSizeKiBps',
        'MaxBandwidthMBpsPerformancePlus', 'MinBandwidthMBpsReadOnly', 'MaxValueOfMaxShares',
        'MaxBurstDurationInMin', 'BurstCreditBucketSizeInGiB', 'MinBandwidthMBpsReadWrite',
        'MaxBandwidthMBpsReadWrite', 'PlatformFaultDomainCount', 'MinIOps',
        'MaxIOpsPerformancePlus', 'MaxBurstIops', 'MinSizeGiB', 'MaxIopsPerGiBReadOnly',
        'MaxBandwidthMBps', 'MaxIOSizeKiBps', 'MaxIopsReadOnly'
    ]),
    ('disks', 'string', [
        'BillingPartitionSizes'
    ]),
    ('hostGroups/hosts', 'int', [
        'Cores', 'vCPUsPerCore', 'vCPUs'
    ]),
    ('hostGroups/hosts', 'boolean', [
        'SupportsAutoplacement'
    ]),
    ('virtualMachines', 'boolean', [
        'LowPriorityCapable', 'CapacityReservationSupported', 'RdmaEnabled', 'UltraSSDAvailable',
        'TrustedLaunchDisabled', 'PremiumIO', 'MemoryPreservingMaintenanceSupported',
        'EncryptionAtHostSupported', 'HibernationSupported', 'EphemeralOSDiskSupported',
        'AcceleratedNetworkingEnabled'
    ]),
    ('virtualMachines', 'decimal', [
        'MemoryGB', 'CachedDiskBytes', 'CombinedTempDiskAndCachedReadBytesPerSecond',
        'UncachedDiskBytesPerSecond', 'CombinedTempDiskAndCachedWriteBytesPerSecond'
    ]),
    ('virtualMachines', 'int', [
        'vCPUsAvailable', 'vCPUsPerCore', 'MaxDataDiskCount', 'CombinedTempDiskAndCachedIOPS',
        'OSVhdSizeMB', 'MaxResourceVolumeMB', 'MaxWriteAcceleratorDisksAllowed',
        'NvmeSizePerDiskInMiB', 'NvmeDiskSizeInMiB', 'UncachedDiskIOPS', 'vCPUs', 'ACUs',
        'MaxNetworkInterfaces', 'MaxNetworkInterfaceS', 'GPUs'
    ]),
    ('virtualMachines', 'string', [
        'HyperVGenerations', 'VMDeploymentTypes', 'ParentSize', 'CpuArchitectureType',
        'SupportedEphemeralOSDiskPlacements', 'ConfidentialComputingType', 'DiskControllerTypes'
    ]),
    ('virtualMachines', 'date', [
        'RetirementDateUtc'
    ])
) AS known(resourcetype, kind, names)
