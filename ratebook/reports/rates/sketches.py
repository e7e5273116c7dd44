"""Approximate price feed statistics from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from ratebook.functions.values import is_non_empty
from ratebook.operators.joins import Lookup
from ratebook.operators.projection import explode_variants
from ratebook.plans.reloading import clear_archived_runs
from ratebook.reports.rates.price_list import filter_consumption_prices
from ratebook.schemas.inputs import PRICE_ITEMS
from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table
from ratebook.sinks.scratch import materialize
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.inputs import read_input

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_FIELDS = ("armskuname", "armregionname", "productname")

METER_SKETCHES = Table(
    "meter_sketches",
    {
        "armregionname": "string",
        "run_ts": TIMESTAMP,
        "item_count": "bigint",
        "meters": "binary",
    },
    partition_by="run_ts",
)

# Bounds a quantile's rank error to 0.1% of the items in its group.
_QUANTILE_ACCURACY = 1_000
# Prices below this have at most 15 significant digits, so they round-trip through a double.
_EXACT_DOUBLE_LIMIT = 100_000
# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking 2,000 values keeps the count error below 0.1% of the items, so a 0.75% threshold
# includes every value with a frequency of at least 1% and excludes all those below 0.5%.
_MAX_TRACKED_VALUES = 2_000
_MIN_FREQUENCY_RATIO = 0.0075


def estimate_price_quantiles(items: DataFrame) -> DataFrame:
    """Estimate price quantiles per run, service and unit. Each is an actual price in its group."""
    prices = filter_consumption_prices(items).filter(col("unitprice").isNotNull())
    keys = ["run_ts", "servicename", "unitofmeasure"]
    price = col("unitprice")
    price_double = price.cast("double")
    loses_precision = (F.abs(price) >= _EXACT_DOUBLE_LIMIT) & ~price.eqNullSafe(
        price_double.try_cast(DECIMAL)
    )
    estimates = percentile_approx(
        price_double, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = materialize(
        prices.groupBy(*keys).agg(
            count("*").alias("item_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            bool_or(loses_precision).alias("loses_digits"),
        )
    )
    if quantiles.filter("loses_digits").isEmpty():
        return quantiles.select(
            *keys, "item_count", *[col(q).cast(DECIMAL) for q in QUANTILES]
        )

    # The sketch stores doubles and some prices lost precision, so look up the original decimals.
    join_key = struct(*keys).alias("key")
    return (
        Lookup(quantiles.select("*", join_key))
        .attach(
            prices.select(join_key, price, "item_id"), ["key"], spread_by=["item_id"]
        )
        .groupBy(*keys, "item_count")
        .agg(*[F.min(when(price_double == col(q), price)).alias(q) for q in QUANTILES])
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles of every service in every run."""
    return estimate_price_quantiles(read_input(spark, data_dir, PRICE_ITEMS))


def meter_sketches(items: DataFrame) -> DataFrame:
    """Compute the item count and a HyperLogLog sketch of meter ids per region and run."""
    # HLL sketches ignore empty strings, which are valid values here, so hash the ids first.
    meter_sketch = hll_sketch_agg(xxhash64("meterid"), _REGISTER_BITS)
    return (
        items.filter("meterid IS NOT NULL AND armregionname IS NOT NULL")
        .groupBy("armregionname", "run_ts")
        .agg(count("*").alias("item_count"), meter_sketch.alias("meters"))
    )


def estimate_distinct_meters(sketches: DataFrame) -> DataFrame:
    """Estimate each region's per-run and cumulative distinct meter counts from the sketches."""
    running_union = hll_union_agg("meters").over(
        Window.partitionBy("armregionname").orderBy("run_ts")
    )
    return sketches.withColumns(
        {
            "meters_in_run": hll_sketch_estimate("meters"),
            "meters_so_far": hll_sketch_estimate(running_union),
        }
    ).drop("meters")


def approx_distinct_meters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct meters in each region, per run and cumulatively.

    The sketches are persisted, so later calls need only the new runs in ``data_dir``.
    """
    items = read_input(spark, data_dir, PRICE_ITEMS)
    with Warehouse(spark, output_dir).update() as transaction:
        clear_archived_runs(transaction, METER_SKETCHES, items)
        transaction.append(METER_SKETCHES, meter_sketches(items))
    return estimate_distinct_meters(transaction.read(METER_SKETCHES))


def find_frequent_values(items: DataFrame) -> DataFrame:
    """Find the values that occur in roughly 1% or more of the items, per run and field."""
    top_k = int(1 / _MIN_FREQUENCY_RATIO) * 2
    top_values = items.groupBy("run_ts").agg(
        count("*").alias("run_item_count"),
        *[
            expr(f"approx_top_k({f}, {top_k}, {_MAX_TRACKED_VALUES}) AS {f}")
            for f in FREQUENT_FIELDS
        ],
    )
    per_field = explode_variants(
        {"field_name": name, "top": col(name)} for name in FREQUENT_FIELDS
    )
    return (
        top_values.select("run_ts", "run_item_count", per_field)
        .select(
            "run_ts",
            "field_name",
            inline("top").alias("field_value", "estimated_count"),
            "run_item_count",
        )
        .filter(is_non_empty(col("field_value")))
        .filter(col("estimated_count") >= col("run_item_count") * _MIN_FREQUENCY_RATIO)
    )


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent sizes, regions and products in each run's price feed."""
    return find_frequent_values(read_input(spark, data_dir, PRICE_ITEMS))
