"""The five resource types of the compute catalog and the tables they are loaded into."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table

# Lineage columns that trace a loaded row back to the archive or to a landed export.
ARCHIVE_LINEAGE_COLUMNS = {"record_id": "bigint"}
EXPORT_LINEAGE_COLUMNS = {"export_id": "bigint", "record_index": "int"}


@dataclass(frozen=True)
class Capability:
    """An entry in a record's capability list that is extracted into its own column.

    ``kind`` is the data type its value must parse as. ``misspelling`` is a fallback name, used
    when no entry matches ``name``.
    """

    name: str
    kind: str = "int"
    misspelling: str | None = None
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.name.lower()

    @property
    def column_type(self) -> str:
        return self.stored_as or self.kind

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, self.misspelling) if self.misspelling else (self.name,)


@dataclass(frozen=True)
class Resource:
    """A resource type. If ``capabilities`` is empty, the capability list is stored as a string."""

    resource_type: str
    capabilities: tuple[Capability, ...] = ()
    single_location: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        return self.resource_type.lower().replace("/", "_")

    def pick(self, *names: str) -> list[Capability]:
        """Return the capabilities with the given names."""
        by_name = {capability.name: capability for capability in self.capabilities}
        return [by_name[name] for name in names]

    def table(self, lineage_cols: Mapping[str, str]) -> Table:
        """Build this resource's typed table definition with the given lineage columns."""
        capability_cols = {
            capability.column: capability.column_type
            for capability in self.capabilities
        }
        columns = {
            "id": "bigint",
            **lineage_cols,
            "apiversions": "string",
            **(capability_cols or {"capabilities": "string"}),
            "capacity": "string",
            "costs": "string",
            "family": "string",
            "kind": "string",
            "locationinfo": "string",
            "locations": "string",
            "name": "string",
            "resourcetype": "string",
            "restrictions": "string",
            "size": "string",
            "tier": "string",
            "run_timestamp": TIMESTAMP,
        }
        columns = {
            self.renamed.get(name, name): dtype for name, dtype in columns.items()
        }
        return Table(self.table_name, columns, partition_by="run_timestamp")


# Capability names match the catalog exactly and are listed in table column order.
AVAILABILITY_SETS = Resource(
    "availabilitySets",
    (Capability("MaximumPlatformFaultDomainCount", stored_as="string"),),
    renamed={"locationinfo": "locationsinfo"},
)

SNAPSHOTS = Resource("snapshots")

DISKS = Resource(
    "disks",
    (
        Capability("MinIopsPerGiBReadOnly"),
        Capability("MaxIOpsReadWrite"),
        Capability("MaxZonalFaultDomainCount"),
        Capability("BurstCreditBucketSizeInIO"),
        Capability("MaxBurstBandwidthMBps"),
        Capability("MaxSizeGiB"),
        Capability("MaxIopsPerGiBReadWrite"),
        Capability("MinIopsReadOnly"),
        Capability("MaxIOps"),
        Capability("MinIOpsReadWrite"),
        Capability("MinBandwidthMBps"),
        Capability("MaxBandwidthMBpsReadOnly"),
        Capability("MinIopsPerGiBReadWrite"),
        Capability("MinIOSizeKiBps"),
        Capability("MaxBandwidthMBpsPerformancePlus"),
        Capability("MinBandwidthMBpsReadOnly"),
        Capability("MaxValueOfMaxShares"),
        Capability("MaxBurstDurationInMin"),
        Capability("BurstCreditBucketSizeInGiB"),
        Capability("MinBandwidthMBpsReadWrite"),
        Capability("MaxBandwidthMBpsReadWrite"),
        Capability("PlatformFaultDomainCount"),
        Capability("MinIOps"),
        Capability("MaxIOpsPerformancePlus"),
        Capability("BillingPartitionSizes", "string"),
        Capability("MaxBurstIops"),
        Capability("MinSizeGiB"),
        Capability("MaxIopsPerGiBReadOnly"),
        Capability("MaxBandwidthMBps"),
        Capability("MaxIOSizeKiBps"),
        Capability("MaxIopsReadOnly"),
    ),
)

HOSTS = Resource(
    "hostGroups/hosts",
    (
        Capability("Cores"),
        Capability("vCPUsPerCore"),
        Capability("vCPUs"),
        Capability("SupportsAutoplacement", "boolean"),
    ),
)

VIRTUAL_MACHINES = Resource(
    "virtualMachines",
    (
        Capability("LowPriorityCapable", "boolean"),
        Capability("MemoryGB", DECIMAL),
        Capability("vCPUsAvailable"),
        Capability("CapacityReservationSupported", "boolean"),
        Capability("CachedDiskBytes", DECIMAL),
        Capability("HyperVGenerations", "string"),
        Capability("vCPUsPerCore"),
        Capability("MaxDataDiskCount"),
        Capability("RdmaEnabled", "boolean"),
        Capability("CombinedTempDiskAndCachedIOPS"),
        Capability("UltraSSDAvailable", "boolean"),
        Capability("VMDeploymentTypes", "string"),
        Capability("CombinedTempDiskAndCachedReadBytesPerSecond", DECIMAL),
        Capability("RetirementDateUtc", "date"),
        Capability("OSVhdSizeMB"),
        Capability("MaxResourceVolumeMB"),
        Capability("TrustedLaunchDisabled", "boolean"),
        Capability("MaxWriteAcceleratorDisksAllowed"),
        Capability("ParentSize", "string"),
        Capability("NvmeSizePerDiskInMiB"),
        Capability("NvmeDiskSizeInMiB"),
        Capability("CpuArchitectureType", "string"),
        Capability("UncachedDiskIOPS"),
        Capability("vCPUs"),
        Capability("PremiumIO", "boolean"),
        Capability("SupportedEphemeralOSDiskPlacements", "string"),
        Capability("ConfidentialComputingType", "string"),
        Capability("DiskControllerTypes", "string"),
        Capability("ACUs"),
        Capability("MemoryPreservingMaintenanceSupported", "boolean"),
        Capability("EncryptionAtHostSupported", "boolean"),
        Capability("MaxNetworkInterfaces", misspelling="MaxNetworkInterfaceS"),
        Capability("HibernationSupported", "boolean"),
        Capability("UncachedDiskBytesPerSecond", DECIMAL),
        Capability("EphemeralOSDiskSupported", "boolean"),
        Capability("GPUs"),
        Capability("AcceleratedNetworkingEnabled", "boolean"),
        Capability("CombinedTempDiskAndCachedWriteBytesPerSecond", DECIMAL),
    ),
    single_location=True,
)

RESOURCES = (AVAILABILITY_SETS, SNAPSHOTS, DISKS, HOSTS, VIRTUAL_MACHINES)

UNREADABLE_EXPORTS = Table(
    "unreadable_exports",
    {
        "export_id": "bigint",
        "subscriptionid": "string",
        "landed_at": TIMESTAMP,
        "reason": "string",
        "run_timestamp": TIMESTAMP,
    },
    partition_by="run_timestamp",
)
