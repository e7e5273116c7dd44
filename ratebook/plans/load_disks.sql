-- The typed disk table, from the archived records that can be loaded.
WITH records AS (FROM sku_records WHERE resourcetype = 'disks')
SELECT
    record_id,
    apiversions,
    max(as_int) FILTER (capability = 'MinIopsPerGiBReadOnly') AS miniopspergibreadonly,
    max(as_int) FILTER (capability = 'MaxIOpsReadWrite') AS maxiopsreadwrite,
    max(as_int) FILTER (capability = 'MaxZonalFaultDomainCount') AS maxzonalfaultdomaincount,
    max(as_int) FILTER (capability = 'BurstCreditBucketSizeInIO') AS burstcreditbucketsizeinio,
    max(as_int) FILTER (capability = 'MaxBurstBandwidthMBps') AS maxburstbandwidthmbps,
    max(as_int) FILTER (capability = 'MaxSizeGiB') AS maxsizegib,
    max(as_int) FILTER (capability = 'MaxIopsPerGiBReadWrite') AS maxiopspergibreadwrite,
    max(as_int) FILTER (capability = 'MinIopsReadOnly') AS miniopsreadonly,
    max(as_int) FILTER (capability = 'MaxIOps') AS maxiops,
    max(as_int) FILTER (capability = 'MinIOpsReadWrite') AS miniopsreadwrite,
    max(as_int) FILTER (capability = 'MinBandwidthMBps') AS minbandwidthmbps,
    max(as_int) FILTER (capability = 'MaxBandwidthMBpsReadOnly') AS maxbandwidthmbpsreadonly,
    max(as_int) FILTER (capability = 'MinIopsPerGiBReadWrite') AS miniopspergibreadwrite,
    max(as_int) FILTER (capability = 'MinIOSizeKiBps') AS miniosizekibps,
    max(as_int) FILTER (capability = 'MaxBandwidthMBpsPerformancePlus')
        AS maxbandwidthmbpsperformanceplus,
    max(as_int) FILTER (capability = 'MinBandwidthMBpsReadOnly') AS minbandwidthmbpsreadonly,
    max(as_int) FILTER (capability = 'MaxValueOfMaxShares') AS maxvalueofmaxshares,
    max(as_int) FILTER (capability = 'MaxBurstDurationInMin') AS maxburstdurationinmin,
    max(as_int) FILTER (capability = 'BurstCreditBucketSizeInGiB') AS burstcreditbucketsizeingib,
    max(as_int) FILTER (capability = 'MinBandwidthMBpsReadWrite') AS minbandwidthmbpsreadwrite,
    max(as_int) FILTER (capability = 'MaxBandwidthMBpsReadWrite') AS maxbandwidthmbpsreadwrite,
    max(as_int) FILTER (capability = 'PlatformFaultDomainCount') AS platformfaultdomaincount,
    max(as_int) FILTER (capability = 'MinIOps') AS miniops,
    max(as_int) FILTER (capability = 'MaxIOpsPerformancePlus') AS maxiopsperformanceplus,
    max(as_string) FILTER (capability = 'BillingPartitionSizes') AS billingpartitionsizes,
    max(as_int) FILTER (capability = 'MaxBurstIops') AS maxburstiops,
    max(as_int) FILTER (capability = 'MinSizeGiB') AS minsizegib,
    max(as_int) FILTER (capability = 'MaxIopsPerGiBReadOnly') AS maxiopspergibreadonly,
    max(as_int) FILTER (capability = 'MaxBandwidthMBps') AS maxbandwidthmbps,
    max(as_int) FILTER (capability = 'MaxIOSizeKiBps') AS maxiosizekibps,
    max(as_int) FILTER (capability = 'MaxIopsReadOnly') AS maxiopsreadonly,
    capacity, costs, family, kind, locationinfo, locations,
    name, resourcetype, restrictions, size, tier, run_timestamp
FROM @accepted_records
LEFT JOIN @capability_values USING (record_id)
GROUP BY ALL
