"""VM size rankings and recommendations based on Linux on-demand prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    bool_or,
    col,
    count,
    lit,
    row_number,
    struct,
    when,
)

from ratebook.functions.capabilities import (
    get_capability_values,
    capability_entries,
    may_contain_capability,
)
from ratebook.functions.prices import price_per_unit
from ratebook.operators.catalog import filter_resource_records
from ratebook.operators.dominance import find_best_dominating_candidate
from ratebook.operators.offers import (
    SHAPE_COLUMNS,
    buyable_offers,
    get_latest_snapshot,
    offer_shapes,
)
from ratebook.operators.projection import explode_variants
from ratebook.schemas.catalog import VIRTUAL_MACHINES
from ratebook.schemas.inputs import SKU_RECORDS
from ratebook.schemas.table import DECIMAL
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_history, read_input

# Required (vCPUs, memory in GB, GPUs) for typical workloads.
VM_REQUIREMENTS = (
    (2, 4, 0),
    (4, 16, 0),
    (8, 64, 0),
    (32, 128, 0),
    (8, 32, 1),
    (32, 128, 4),
)

_MARKET_KEY = ("run_timestamp", "location")
_UNIT_COLUMNS = {"vcpu": "vcpus", "memory_gb": "instance_memory", "gpu": "gpus"}
_REQUIREMENT_COLUMNS = ("need_vcpus", "need_memory_gb", "need_gpus")


def rank_by_unit_cost(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` sizes with the lowest unit cost per snapshot, region and resource.

    Ties are broken by name. Spark applies the rank limit in each task before the shuffle, so the
    window receives only a few rows per task.
    """
    unpivoted_units = explode_variants(
        {"unit_kind": kind, "units": col(column).cast(DECIMAL)}
        for kind, column in _UNIT_COLUMNS.items()
    )
    rank_window = Window.partitionBy(*_MARKET_KEY, "unit_kind").orderBy(
        asc_nulls_last("unit_cost"), "name"
    )
    return (
        offer_shapes(history)
        .filter("price > 0")
        .select(*_MARKET_KEY, "name", "price", unpivoted_units)
        .filter("units > 0")
        .withColumn("unit_cost", price_per_unit(col("price"), col("units")))
        .withColumn("cost_rank", row_number().over(rank_window))
        .filter(col("cost_rank") <= top_n)
        .select(*_MARKET_KEY, "unit_kind", "cost_rank", "name", "unit_cost")
    )


def unit_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's five cheapest VM sizes per vCPU, per GB of memory and per GPU."""
    return rank_by_unit_cost(read_history(spark, data_dir))


def find_cheapest_matching_sizes(
    history: DataFrame, requirements: Sequence[tuple[int, int, int]] = VM_REQUIREMENTS
) -> DataFrame:
    """Return the cheapest matching size and match count per snapshot, region and requirement."""
    cheapest = F.min(struct("price", "name"))
    return (
        buyable_offers(history)
        .select(
            "*",
            explode_variants(
                dict(zip(_REQUIREMENT_COLUMNS, requirement))
                for requirement in requirements
            ),
        )
        .filter(
            "vcpus >= need_vcpus AND instance_memory >= need_memory_gb AND gpus >= need_gpus"
        )
        .groupBy(*_MARKET_KEY, *_REQUIREMENT_COLUMNS)
        .agg(
            count("*").alias("candidate_count"),
            cheapest["name"].alias("name"),
            cheapest["price"].alias("price"),
        )
    )


def cheapest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest VM size per region that meets each vCPU, memory and GPU requirement."""
    return find_cheapest_matching_sizes(read_history(spark, data_dir))


def find_pareto_optimal_offers(history: DataFrame) -> DataFrame:
    """Return the offers not dominated on price and resources within their snapshot and region.

    Offers are ordered by price ascending, then by resources descending. An offer is Pareto-optimal
    if and only if it sorts first among the offers with at least as much of every resource.
    """
    offers = buyable_offers(history)
    sort_key = struct("price", *[(-col(name)).alias(name) for name in SHAPE_COLUMNS])
    shapes = (
        offers.groupBy(*_MARKET_KEY, *SHAPE_COLUMNS)
        .agg(F.min("price").alias("price"))
        .select(
            *_MARKET_KEY,
            *SHAPE_COLUMNS,
            sort_key.alias("candidate"),
            lit(True).alias("is_wanted")
        )
    )
    pareto_frontier = (
        find_best_dominating_candidate(shapes, _MARKET_KEY)
        .withColumn("price", col("best.price"))
        .filter(col("best") == sort_key)
    )
    return offers.join(
        pareto_frontier, [*_MARKET_KEY, *SHAPE_COLUMNS, "price"], "semi"
    ).select(*_MARKET_KEY, "name", *SHAPE_COLUMNS, "price")


def price_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the VM sizes on the Pareto frontier of price and resources."""
    return find_pareto_optimal_offers(read_history(spark, data_dir))


def extract_retirement_dates(records: DataFrame) -> DataFrame:
    """Return the earliest retirement date for each VM size that has one in any record."""
    capabilities_json = col("capabilities")
    retirement_dates = get_capability_values(
        capability_entries(capabilities_json), "RetirementDateUtc", "date"
    )
    return (
        filter_resource_records(records, VIRTUAL_MACHINES)
        .filter(may_contain_capability(capabilities_json, "RetirementDateUtc"))
        .select("name", capabilities_json)
        .distinct()
        .groupBy("name")
        .agg(F.min(array_min(retirement_dates)).alias("retirement_date"))
        .filter(col("retirement_date").isNotNull())
    )


def find_replacement_offers(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return each retiring offer in the latest snapshot with its cheapest replacement.

    A replacement is a non-retiring offer in the same region with at least as much of every
    resource.
    """
    offers = materialize(
        buyable_offers(get_latest_snapshot(history)).join(
            extract_retirement_dates(records), "name", "left"
        )
    )
    is_retiring = col("retirement_date").isNotNull()
    shapes = offers.groupBy("location", *SHAPE_COLUMNS).agg(
        F.min(when(~is_retiring, struct("price", "name"))).alias("candidate"),
        bool_or(is_retiring).alias("is_wanted"),
    )
    return (
        offers.filter(is_retiring)
        .join(
            find_best_dominating_candidate(shapes, ["location"]),
            ["location", *SHAPE_COLUMNS],
        )
        .selectExpr(
            "name",
            "location",
            "retirement_date",
            "price",
            "best.name AS replacement_name",
            "best.price AS replacement_price",
        )
    )


def retiring_size_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest non-retiring replacement for each offer of a retiring VM size."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    return find_replacement_offers(records, read_history(spark, data_dir))
