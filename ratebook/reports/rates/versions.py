"""Reports on effective rates and on rate changes between deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, struct, when

from ratebook.functions.values import leading_date
from ratebook.operators.runs import assign_run_comparisons
from ratebook.schemas.inputs import DELIVERIES, PRICE_ITEMS
from ratebook.schemas.rates import RATE_KEY
from ratebook.sources.inputs import read_input


def get_effective_rates(items: DataFrame) -> DataFrame:
    """Return each rate's latest item effective as of each run date, breaking ties by highest id.

    ``next_start_date`` is the start date of the earliest future-dated price.
    """
    start_date = col("start_date")
    has_started = start_date <= col("run_ts").cast("date")
    return (
        items.filter(col("meterid").isNotNull())
        .withColumn("start_date", leading_date(col("effectivestartdate")))
        .groupBy("run_ts", *RATE_KEY)
        .agg(
            F.max(when(has_started, struct(start_date, "item_id", "unitprice"))).alias(
                "winner"
            ),
            F.min(when(~has_started, start_date)).alias("next_start_date"),
        )
        .filter(col("winner").isNotNull())
        .select(
            "run_ts",
            *RATE_KEY,
            "winner.item_id",
            "winner.start_date",
            "winner.unitprice",
            "next_start_date",
        )
    )


def effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each rate's effective price as of the run date from past and future-dated prices."""
    return get_effective_rates(read_input(spark, data_dir, PRICE_ITEMS))


def detect_rate_changes(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Detect the rates added, removed or repriced in each delivered run since the previous one."""

    def max_price_where(condition: Column) -> Column:
        return F.max(when(condition, col("unitprice")))

    is_new = col("is_new")
    old_price = max_price_where(~is_new)
    new_price = max_price_where(is_new)
    change_kind = (
        when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "removed")
        .when(~old_price.eqNullSafe(new_price), "repriced")
    )
    return (
        assign_run_comparisons(items.filter(col("meterid").isNotNull()), deliveries)
        .groupBy("run_ts", *RATE_KEY, "previous_run")
        .agg(
            change_kind.alias("change_kind"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .filter(col("change_kind").isNotNull())
    )


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rates added, removed or repriced between consecutive completed deliveries."""
    items = read_input(spark, data_dir, PRICE_ITEMS)
    return detect_rate_changes(items, read_input(spark, data_dir, DELIVERIES))
