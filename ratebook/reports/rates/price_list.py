"""Summaries and costs from the pay-as-you-go price list."""

from collections.abc import Sequence
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from ratebook.defaults import CURRENCY
from ratebook.functions.prices import CONSUMPTION
from ratebook.operators.joins import lookup_table
from ratebook.operators.projection import explode_variants
from ratebook.schemas.inputs import PRICE_ITEMS
from ratebook.sources.inputs import read_input

QUANTITIES = (100, 10_000, 1_000_000)

_ROLLUP_COLUMNS = ("servicefamily", "servicename", "armregionname")


def filter_consumption_prices(items: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Filter items to consumption prices in the given currency."""
    return items.filter(
        (col("type") == CONSUMPTION) & (col("currencycode") == currency)
    )


def _count_first_occurrences(prices: DataFrame, id_col: str) -> DataFrame:
    """Count first occurrences of ids at each rollup level, per run, family, service and region.

    Each id's rows are sorted by the rollup columns. A row is a first occurrence at a level unless
    the previous row is in the same group, so ``<id_col>_<level>`` sums to an exact distinct count.
    """
    group_key = struct(*_ROLLUP_COLUMNS)
    prev_key = lag(group_key).over(
        Window.partitionBy("run_ts", id_col).orderBy(*_ROLLUP_COLUMNS)
    )
    change_flags = [
        ~col(name).eqNullSafe(col("previous")[name]) for name in _ROLLUP_COLUMNS
    ]
    is_first = accumulate(change_flags, or_, initial=isnull("previous"))
    return (
        prices.filter(isnotnull(id_col))
        .select("run_ts", id_col, *_ROLLUP_COLUMNS)
        .distinct()
        .withColumn("previous", prev_key)
        .groupBy("run_ts", *_ROLLUP_COLUMNS)
        .agg(
            *[
                count_if(flag).alias(f"{id_col}_{level}")
                for level, flag in enumerate(is_first)
            ]
        )
    )


def rollup_prices(items: DataFrame) -> DataFrame:
    """Roll up counts and price ranges by run (level 0), family (1), service (2) and region (3).

    Items, meters and products are each pre-aggregated to one row per run, family, service and
    region. Rolling up only those rows avoids duplicating every id for each level.
    """
    prices = filter_consumption_prices(items)
    totals = prices.groupBy("run_ts", *_ROLLUP_COLUMNS).agg(
        count("*").alias("item_count"),
        F.min("unitprice").alias("lowest_price"),
        F.max("unitprice").alias("highest_price"),
    )
    for id_col in ("meterid", "productid"):
        totals = totals.unionByName(
            _count_first_occurrences(prices, id_col), allowMissingColumns=True
        )

    levels = range(len(_ROLLUP_COLUMNS) + 1)
    detail_level = len(_ROLLUP_COLUMNS) - bit_count(grouping_id())

    def count_distinct(id_col: str) -> Column:
        counts_by_level = array(*[F.sum(f"{id_col}_{level}") for level in levels])
        return coalesce(get(counts_by_level, detail_level), lit(0))

    grouping_sets = [["run_ts", *_ROLLUP_COLUMNS[:level]] for level in levels]
    return (
        totals.groupingSets(grouping_sets, "run_ts", *_ROLLUP_COLUMNS)
        .agg(
            detail_level.alias("detail_level"),
            F.sum("item_count").alias("item_count"),
            count_distinct("meterid").alias("meter_count"),
            count_distinct("productid").alias("product_count"),
            F.min("lowest_price").alias("lowest_price"),
            F.max("highest_price").alias("highest_price"),
        )
        .select(
            "run_ts",
            "detail_level",
            *_ROLLUP_COLUMNS,
            "item_count",
            "meter_count",
            "product_count",
            "lowest_price",
            "highest_price",
        )
    )


def service_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price list by service family, service and region, with subtotals."""
    return rollup_prices(read_input(spark, data_dir, PRICE_ITEMS))


def compute_tiered_costs(
    items: DataFrame, quantities: Sequence[int] = QUANTITIES
) -> DataFrame:
    """Compute each quantity's cost per multi-tier meter. A tier ends where the next one starts."""
    meter_key = ["run_ts", "meterid"]
    valid_prices = filter_consumption_prices(items).filter(
        "meterid IS NOT NULL AND unitprice IS NOT NULL AND tierminimumunits >= 0"
    )
    tier_window = Window.partitionBy(*meter_key).orderBy("tier_start")
    # Most meters have a single tier starting at 0, so filter them out before aggregating.
    tiered_meters = lookup_table(
        valid_prices.filter("tierminimumunits > 0").select("meterid").distinct()
    )
    tiers = (
        valid_prices.join(tiered_meters, "meterid", "semi")
        .groupBy(*meter_key, col("tierminimumunits").alias("tier_start"))
        .agg(F.max("unitprice").alias("price"))
        .withColumn("tier_end", lead("tier_start").over(tier_window))
        .withColumn("tier_no", row_number().over(tier_window))
        .filter("tier_no > 1 OR tier_end IS NOT NULL")
    )

    tier_units = greatest(least("quantity", "tier_end") - col("tier_start"), lit(0))
    return (
        tiers.withColumn(
            "quantity", explode(lit(list(quantities)).cast("array<bigint>"))
        )
        .groupBy(*meter_key, "quantity")
        .agg(
            count_if(tier_units > 0).cast("int").alias("tiers_used"),
            F.sum(col("price").cast("double") * tier_units.cast("double")).alias(
                "total_cost"
            ),
        )
    )


def tiered_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the default quantities on meters with tiered pricing."""
    return compute_tiered_costs(read_input(spark, data_dir, PRICE_ITEMS))
