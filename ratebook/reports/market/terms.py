"""Purchase model discounts and operating system price premiums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, when

from ratebook.operators.medians import aggregate_with_medians
from ratebook.operators.offers import offer_values
from ratebook.operators.projection import explode_variants
from ratebook.schemas.matrix import (
    MEASURES,
    OFFER_KEY,
    PURCHASE_MODELS,
    OPERATING_SYSTEMS,
)
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_history

_TERM_SUFFIXES = {1: "1_year", 3: "3_years"}


def _positive_or_null(measure: str) -> Column:
    return when(col(measure) > 0, col(measure))


def summarize_discounts(history: DataFrame) -> DataFrame:
    """Summarize discounts off the on-demand price per snapshot, region, OS and purchase model."""
    discount_measures = {
        f"{os_name}_{model}": (os_name, model)
        for os_name in OPERATING_SYSTEMS
        for model in PURCHASE_MODELS
        if model != "on_demand_cost"
    }
    discounts = [
        (
            1
            - _positive_or_null(measure)
            / _positive_or_null(f"{os_name}_on_demand_cost")
        ).alias(measure)
        for measure, (os_name, _) in discount_measures.items()
    ]
    # Aggregate the ten discount columns before unpivoting to avoid a tenfold increase in rows.
    group_keys = ["run_timestamp", "location"]
    history_as_doubles = history.withColumns(
        {name: col(name).cast("double") for name in MEASURES}
    )
    summaries = aggregate_with_medians(
        materialize(offer_values(history_as_doubles).select(*group_keys, *discounts)),
        group_keys,
        list(discount_measures),
        *[
            expr(f"{stat}({measure}) AS {stat}_{measure}")
            for measure in discount_measures
            for stat in ("count", "mean", "max")
        ],
    )
    unpivoted_discounts = explode_variants(
        {
            "os": os_name,
            "purchase_model": model,
            "offer_count": col(f"count_{measure}"),
            **{
                f"{stat}_discount": col(f"{stat}_{measure}")
                for stat in ("mean", "median", "max")
            },
        }
        for measure, (os_name, model) in discount_measures.items()
    )
    return summaries.select(*group_keys, unpivoted_discounts).filter("offer_count > 0")


def purchase_model_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spot, savings plan and reservation discounts by region and operating system."""
    return summarize_discounts(read_history(spark, data_dir))


def find_cheapest_commitments(history: DataFrame) -> DataFrame:
    """Select the cheaper of savings plan and reservation per offer, OS and term.

    Ties go to the savings plan. A commitment is billed for every hour, so it is cheaper than
    on-demand when VM utilization exceeds ``break_even_share``.
    """
    unpivoted_terms = explode_variants(
        {
            "os": os_name,
            "term_years": years,
            "savings": _positive_or_null(f"{os_name}_savings_price_{suffix}"),
            "reservation": _positive_or_null(f"{os_name}_reservation_{suffix}"),
            "on_demand_price": _positive_or_null(f"{os_name}_on_demand_cost"),
        }
        for os_name in OPERATING_SYSTEMS
        for years, suffix in _TERM_SUFFIXES.items()
    )
    committed_price = least("savings", "reservation")
    on_demand_price = col("on_demand_price")
    model = when(col("savings") == committed_price, "savings").otherwise("reservation")
    return (
        offer_values(history)
        .select("run_timestamp", *OFFER_KEY, unpivoted_terms)
        .filter(on_demand_price.isNotNull() & committed_price.isNotNull())
        .select(
            "run_timestamp",
            *OFFER_KEY,
            "os",
            "term_years",
            model.alias("purchase_model"),
            committed_price.alias("committed_price"),
            on_demand_price,
            (committed_price.cast("double") / on_demand_price.cast("double")).alias(
                "break_even_share"
            ),
        )
    )


def best_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offer's cheapest commitment and its break-even utilization against on-demand."""
    return find_cheapest_commitments(read_history(spark, data_dir))


def compute_windows_premiums(history: DataFrame) -> DataFrame:
    """Summarize the per-vCPU Windows on-demand premium across regions, per snapshot and size."""
    required_columns = ["vcpus", "linux_on_demand_cost", "windows_on_demand_cost"]
    price_difference = col("windows_on_demand_cost") - col("linux_on_demand_cost")
    return (
        offer_values(history, required_columns)
        .filter(" AND ".join(f"{name} > 0" for name in required_columns))
        .withColumn("premium", price_difference.cast("double") / col("vcpus"))
        .groupBy("run_timestamp", "name")
        .agg(
            count("*").alias("location_count"),
            F.min("premium").alias("min_premium"),
            avg("premium").alias("mean_premium"),
            F.max("premium").alias("max_premium"),
        )
    )


def windows_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Windows premium over Linux per vCPU-hour for each VM size."""
    return compute_windows_premiums(read_history(spark, data_dir))
