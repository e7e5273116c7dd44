"""Price change events, validity periods, point-in-time lookups and a chained price index."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnull,
    lag,
    last,
    lead,
    log,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from ratebook.functions.values import time_literal
from ratebook.operators.offers import (
    get_latest_values,
    offer_window,
    offer_values,
    positive_prices,
    with_calendar,
)
from ratebook.operators.projection import explode_variants
from ratebook.schemas.matrix import MEASURES, OFFER_KEY
from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.inputs import read_history

AS_OF_TIMESTAMPS = (
    datetime(2025, 1, 17, 12),
    datetime(2025, 2, 1, 12),
    datetime(2025, 2, 5, 12),
    datetime(2025, 2, 15, 12),
)

_ON_DEMAND_MEASURES = ("linux_on_demand_cost", "windows_on_demand_cost")
PRICE_PERIODS = Table(
    "price_periods",
    {
        "name": "string",
        "location": "string",
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "snapshot_count": "bigint",
        **dict.fromkeys(_ON_DEMAND_MEASURES, DECIMAL),
    },
)


def detect_price_changes(history: DataFrame) -> DataFrame:
    """Return the changes between consecutive non-null values of each measure, per offer.

    All twelve measures share one window over the wide rows, which are unpivoted only afterwards.
    """
    preceding_window = offer_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_columns = {}
    for measure in MEASURES:
        priced_at = when(col(measure).isNotNull(), col("run_timestamp"))
        previous_columns[f"{measure}_before"] = last(measure, ignorenulls=True).over(
            preceding_window
        )
        previous_columns[f"{measure}_seen"] = F.max(priced_at).over(preceding_window)
    unpivoted_measures = explode_variants(
        {
            "measure_name": measure,
            "run_timestamp": col("run_timestamp"),
            "previous_timestamp": col(f"{measure}_seen"),
            "old_price": col(f"{measure}_before"),
            "new_price": col(measure),
        }
        for measure in MEASURES
    )
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        offer_values(history)
        .withColumns(previous_columns)
        .select(*OFFER_KEY, unpivoted_measures)
        .filter(old_price != new_price)
        .withColumn(
            "relative_change",
            try_divide(
                (new_price - old_price).cast("double"), old_price.cast("double")
            ),
        )
    )


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price increase and decrease in the history, for all twelve measures."""
    return detect_price_changes(read_history(spark, data_dir))


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Collapse each offer's consecutive snapshots with unchanged on-demand prices into periods.

    ``valid_to`` is the first snapshot after the period, or null if the period is still open.
    """
    same_price_window = Window.partitionBy(*OFFER_KEY, *_ON_DEMAND_MEASURES).orderBy(
        "run_no"
    )
    # Gaps and islands: the difference is constant until the offer is absent or a price changes.
    island_id = col("run_no") - row_number().over(same_price_window)
    return (
        with_calendar(offer_values(history, _ON_DEMAND_MEASURES), history)
        .withColumn("stretch", island_id)
        .groupBy(*OFFER_KEY, *_ON_DEMAND_MEASURES, "stretch")
        .agg(
            F.min("run_timestamp").alias("valid_from"),
            max_by("next_run", "run_no").alias("valid_to"),
            count("*").alias("snapshot_count"),
        )
        .select(*PRICE_PERIODS.columns)
    )


def price_validity_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a compact table of on-demand prices with their validity periods."""
    periods = build_validity_periods(read_history(spark, data_dir))
    return Warehouse(spark, output_dir).replace(PRICE_PERIODS, periods)


def get_prices_as_of(
    history: DataFrame, timestamps: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Return each offer's prices from its latest snapshot at or before each timestamp.

    ``is_stale`` is true if the offer is missing from a later snapshot at or before that timestamp.
    """
    run_ts = col("run_timestamp")
    as_of = col("as_of")
    cutoffs = [time_literal(timestamp) for timestamp in sorted(set(timestamps))]
    # Bucket rows by their next cutoff, then forward-fill each bucket's latest row until superseded.
    next_cutoff = coalesce(*[when(run_ts <= cutoff, cutoff) for cutoff in cutoffs])
    latest_prices = get_latest_values(
        history.filter(run_ts <= cutoffs[-1]).withColumn("next_moment", next_cutoff),
        [*OFFER_KEY, "next_moment"],
    )
    return (
        with_calendar(latest_prices, history)
        .withColumn("replaced_at", lead(run_ts).over(offer_window()))
        .withColumn("as_of", explode(array(*cutoffs)))
        .filter(
            (run_ts <= as_of) & (isnull("replaced_at") | (col("replaced_at") > as_of))
        )
        .withColumn("is_stale", (col("next_run") <= as_of).eqNullSafe(True))
        .select("as_of", *OFFER_KEY, "run_timestamp", "is_stale", *MEASURES)
    )


def matrix_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Look up every offer's last known prices as of each timestamp, to check quotes or bills."""
    return get_prices_as_of(read_history(spark, data_dir), timestamps)


def compute_chained_index(history: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) over each region's consecutive snapshots.

    Each link is the geometric mean of the Linux on-demand price ratios for the offers priced in
    both a snapshot and the region's previous one.
    """
    history_window = offer_window()
    log_price = log(col("price").cast("double"))
    # Aggregating by previously priced snapshot leaves only a few rows per region and snapshot.
    regional_changes = (
        positive_prices(history, "linux_on_demand_cost")
        .withColumn("last_priced", lag("run_timestamp").over(history_window))
        .withColumn("log_change", log_price - lag(log_price).over(history_window))
        .groupBy("location", "run_timestamp", "last_priced")
        .agg(count("*").alias("offers"), avg("log_change").alias("log_change"))
        .groupBy("location", "run_timestamp")
        .agg(F.max(struct("last_priced", "offers", "log_change")).alias("nearest"))
    )

    region_window = Window.partitionBy("location").orderBy("run_timestamp")
    is_linked = col("nearest.last_priced") == lag("run_timestamp").over(region_window)
    links = regional_changes.withColumns(
        {
            "matched_count": when(is_linked, col("nearest.offers")).otherwise(0),
            "log_link": when(is_linked, col("nearest.log_change")).otherwise(0.0),
        }
    )
    return links.select(
        "location",
        "run_timestamp",
        "matched_count",
        exp("log_link").alias("link_ratio"),
        (100 * exp(F.sum("log_link").over(region_window))).alias("price_index"),
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's price level over time, unaffected by launches and withdrawals."""
    return compute_chained_index(read_history(spark, data_dir))
