"""Reports on catalog capabilities: profiling, change detection and VM size lineage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    countDistinct,
    explode,
    get,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    sort_array,
    when,
)

from ratebook.defaults import SUBSCRIPTION
from ratebook.functions.capabilities import (
    get_capability_values,
    capability_entries,
    may_contain_capability,
)
from ratebook.functions.json_text import is_malformed
from ratebook.functions.values import NULL_MARKER, digest, without_null_marker
from ratebook.operators.catalog import (
    get_regional_listings,
    filter_named_records,
    filter_resource_records,
)
from ratebook.operators.chains import resolve_chain_ends
from ratebook.operators.joins import lookup_table
from ratebook.operators.projection import with_computed
from ratebook.schemas.catalog import RESOURCES, VIRTUAL_MACHINES
from ratebook.schemas.inputs import SKU_RECORDS
from ratebook.schemas.matrix import OFFER_KEY
from ratebook.sources.inputs import read_input


def profile_capabilities(records: DataFrame) -> DataFrame:
    """Compute counts per resource type and capability, flagging those mapped to a table column."""
    # Capability lists repeat across regions, runs and subscriptions, so deduplicate before parsing.
    distinct_lists = records.groupBy("resourcetype", "capabilities").agg(
        count("*").alias("copies"),
        F.min("run_ts").alias("first_run"),
        F.max("run_ts").alias("last_run"),
    )
    sorted_entries = sort_array(capability_entries(col("capabilities")))
    entries = with_computed(distinct_lists, entries=sorted_entries).select(
        "*", posexplode("entries").alias("place", "entry")
    )

    name = col("entry.name")
    value = without_null_marker(col("entry.value"))
    is_first_occurrence = ~name.eqNullSafe(get("entries", col("place") - 1)["name"])
    copies = col("copies")
    is_loaded = lit(False)
    for resource in RESOURCES:
        aliases = [
            alias
            for capability in resource.capabilities
            for alias in capability.spellings
        ]
        matches_type = col("resourcetype").eqNullSafe(resource.resource_type)
        is_loaded |= matches_type & col("capability").isin(aliases)

    return (
        entries.filter(name.isNotNull())
        .groupBy("resourcetype", name.alias("capability"))
        .agg(
            F.sum(copies).alias("entry_count"),
            F.sum(when(is_first_occurrence, copies)).alias("record_count"),
            countDistinct(value).alias("value_count"),
            F.sum(when(value.isNull(), copies).otherwise(0)).alias("missing_count"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )
        .withColumn("is_loaded", is_loaded)
    )


def capability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every capability to detect new or misspelt ones that the fixed schemas drop."""
    return profile_capabilities(read_input(spark, data_dir, SKU_RECORDS))


def detect_capability_changes(records: DataFrame, subscription: str) -> DataFrame:
    """Return capabilities that changed since each VM offer's previous run with a parseable list.

    Capability lists rarely change, so runs are first compared by hash, and only lists that may
    differ are exploded into entries.
    """
    raw_json = col("capabilities")
    offers = get_regional_listings(
        filter_resource_records(records, VIRTUAL_MACHINES, subscription)
    )
    has_entries = raw_json.rlike(r"\A\s*\[\s*[^\s\]]") & ~is_malformed(raw_json)
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("run_ts")
    candidates = lookup_table(
        offers.filter(has_entries)
        .withColumn("digest", digest(raw_json))
        .groupBy("run_ts", *OFFER_KEY)
        .agg(
            when(F.min("digest") == F.max("digest"), F.min("digest")).alias("only_list")
        )
        .withColumn("previous_run", lag("run_ts").over(offer_window))
        .withColumn("is_same", col("only_list") == lag("only_list").over(offer_window))
        .filter("previous_run IS NOT NULL AND is_same IS NOT TRUE")
        .select(
            "run_ts",
            *OFFER_KEY,
            "previous_run",
            explode(array("previous_run", "run_ts")).alias("listed_in"),
        )
    )

    value = col("value")
    is_new = col("listed_in") == col("run_ts")
    return (
        offers.withColumnRenamed("run_ts", "listed_in")
        .join(candidates, [*OFFER_KEY, "listed_in"])
        .select(
            *candidates.columns,
            inline(capability_entries(raw_json)).alias("capability", "value"),
        )
        .filter(col("capability").isNotNull() & (value != NULL_MARKER))
        .groupBy("run_ts", *OFFER_KEY, "capability", "previous_run")
        .agg(
            F.max(when(~is_new, value)).alias("old_value"),
            F.max(when(is_new, value)).alias("new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def capability_changes(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """List the VM offer capabilities that were added, removed or changed between runs."""
    return detect_capability_changes(
        read_input(spark, data_dir, SKU_RECORDS), subscription
    )


def resolve_size_lineage(records: DataFrame) -> DataFrame:
    """Return each VM size with its parent, root and depth in the size hierarchy.

    ``lineage_status`` is ``ok``, ``unknown_root`` (root not in the catalog) or ``loop`` (cycle).
    """
    raw_json = col("capabilities")
    parents = get_capability_values(capability_entries(raw_json), "ParentSize")
    edges = (
        filter_named_records(filter_resource_records(records, VIRTUAL_MACHINES))
        .select(
            "name",
            when(may_contain_capability(raw_json, "ParentSize"), raw_json).alias(
                "capabilities"
            ),
        )
        .distinct()
        .select(col("name").alias("node"), array_max(parents).alias("successor"))
        .groupBy("node")
        .agg(F.max("successor").alias("successor"))
    )
    status = (
        when(isnull("chain_end"), "loop")
        .when(col("ends_at_node"), "ok")
        .otherwise("unknown_root")
    )
    return resolve_chain_ends(edges).select(
        col("node").alias("name"),
        col("successor").alias("parent_name"),
        col("chain_end").alias("root_name"),
        col("steps").cast("int").alias("depth"),
        status.alias("lineage_status"),
    )


def size_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every constrained VM size through its parents to the full size it derives from."""
    return resolve_size_lineage(read_input(spark, data_dir, SKU_RECORDS))
