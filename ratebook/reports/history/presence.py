"""Offer lifecycle and snapshot completeness reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_size,
    bool_and,
    col,
    collect_set,
    count,
    countDistinct,
    datediff,
    percentile,
    transform,
)

from ratebook.operators.offers import with_calendar
from ratebook.schemas.matrix import MEASURES, OFFER_KEY
from ratebook.sources.inputs import read_history

# A snapshot is partial if its price count is below this percentage of the median over the
# preceding BASELINE_SNAPSHOTS snapshots.
PARTIAL_THRESHOLD_PERCENT = 90
BASELINE_SNAPSHOTS = 5


def compute_offer_lifetimes(history: DataFrame) -> DataFrame:
    """Compute each offer's first and last snapshot, gap count and delay after its size's launch."""
    run_numbers = col("seen_in")
    island_ends = array_except(
        transform(run_numbers, lambda run_no: run_no + 1), run_numbers
    )
    first_seen_date = col("first_seen").cast("date")
    launch_date = F.min(first_seen_date).over(Window.partitionBy("name"))
    return (
        with_calendar(history, history)
        .groupBy(*OFFER_KEY)
        .agg(
            F.min("run_timestamp").alias("first_seen"),
            F.max("run_timestamp").alias("last_seen"),
            collect_set("run_no").alias("seen_in"),
            bool_and(col("next_run").isNotNull()).alias("is_withdrawn"),
        )
        .select(
            *OFFER_KEY,
            "first_seen",
            "last_seen",
            array_size(run_numbers).cast("bigint").alias("snapshot_count"),
            (array_size(island_ends) - 1).cast("bigint").alias("gap_count"),
            (array_min(run_numbers) > 0).alias("is_new"),
            "is_withdrawn",
            datediff(first_seen_date, launch_date).alias("rollout_days"),
        )
    )


def offer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the launch, availability gaps and withdrawal of each VM size in each region."""
    return compute_offer_lifetimes(read_history(spark, data_dir))


def check_snapshot_completeness(history: DataFrame) -> DataFrame:
    """Count rows, offers and prices per snapshot, and compare the price count to its baseline."""
    row_price_count = sum(col(measure).isNotNull().cast("int") for measure in MEASURES)
    # An unpartitioned window is safe here because there is only one row per snapshot.
    baseline_window = Window.orderBy("run_timestamp").rowsBetween(
        -BASELINE_SNAPSHOTS, -1
    )
    is_below_threshold = (
        col("price_count") * 100 < col("usual_price_count") * PARTIAL_THRESHOLD_PERCENT
    )
    return (
        history.groupBy("run_timestamp")
        .agg(
            count("*").alias("row_count"),
            countDistinct(*OFFER_KEY).alias("offer_count"),
            F.sum(row_price_count).alias("price_count"),
        )
        .withColumn(
            "usual_price_count", percentile("price_count", 0.5).over(baseline_window)
        )
        .withColumn("is_partial", is_below_threshold.eqNullSafe(True))
    )


def partial_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the snapshots that were taken from an incomplete load."""
    return check_snapshot_completeness(read_history(spark, data_dir))
