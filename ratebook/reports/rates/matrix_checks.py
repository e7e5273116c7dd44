"""Price matrix audits: price lineage, a rebuild under stricter rules, and inversion checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct

from ratebook.defaults import CURRENCY, SUBSCRIPTION
from ratebook.functions.prices import ONE_YEAR, THREE_YEARS, plan_price
from ratebook.operators.faults import accepted
from ratebook.operators.matrix import (
    archived_matrix,
    archived_vms,
    model_quotes,
    per_hour,
    price_matrix,
)
from ratebook.operators.offers import offer_values
from ratebook.operators.projection import explode_variants
from ratebook.operators.rates import normalize_items
from ratebook.schemas.inputs import PRICE_ITEMS, SKU_RECORDS
from ratebook.schemas.matrix import OFFER_KEY, PURCHASE_MODELS, OPERATING_SYSTEMS
from ratebook.sources.inputs import read_input

_RUN_OFFER_KEY = ["run_timestamp", *OFFER_KEY]
# (model, upper bound) pairs: the first purchase model should not cost more than the second.
_UPPER_BOUND_PAIRS = (
    *[
        (model, "on_demand_cost")
        for model in PURCHASE_MODELS
        if model != "on_demand_cost"
    ],
    ("savings_price_3_years", "savings_price_1_year"),
    ("reservation_3_years", "reservation_1_year"),
)


def find_price_source_items(
    records: DataFrame, items: DataFrame, subscription: str
) -> DataFrame:
    """Return the source item and the number of candidate items for each price in the matrix.

    Ties on the highest price are broken by the highest item id.
    """
    model_prices = explode_variants(
        {"model": model, "price": per_hour(model, col(model))}
        for model in PURCHASE_MODELS
    )
    item_cols = ["item_id", "currency_code", "effective_start_date"]
    vms = archived_vms(records, subscription).withColumnRenamed("locations", "location")
    return (
        model_quotes(accepted(normalize_items(items)))
        .select(*_RUN_OFFER_KEY, "os", *item_cols, model_prices)
        .filter("os IS NOT NULL AND price IS NOT NULL")
        .groupBy(*_RUN_OFFER_KEY, concat_ws("_", "os", "model").alias("measure_name"))
        .agg(
            F.max(struct("price", *item_cols)).alias("winner"),
            count("*").alias("item_count"),
        )
        .join(vms, _RUN_OFFER_KEY, "semi")
        .select(*_RUN_OFFER_KEY, "measure_name", "winner.*", "item_count")
    )


def price_provenance(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Trace every price in the matrix to its source item, currency and effective start date."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    return find_price_source_items(
        records, read_input(spark, data_dir, PRICE_ITEMS), subscription
    )


def get_effective_rates_in_currency(
    items: DataFrame, currency: str = CURRENCY
) -> DataFrame:
    """Return the valid rates in the given currency that are effective as of their run date.

    Items are deduplicated per offer, meter, type, term and tier by latest start date, then highest
    id. Savings plan columns are populated by term rather than by array position.
    """
    # Copy the plans to a separate column so they pass through validation unchanged.
    currency_items = items.filter(col("currencycode") == currency)
    rates = accepted(
        normalize_items(currency_items.withColumn("plans", col("savingsplan")))
    )
    rate_key = ["meter_id", "type", "reservation_term", "tier_minimum_units"]
    keys = [
        "run_timestamp",
        "arm_sku_name",
        "arm_region_name",
        "product_name",
        "sku_name",
        *rate_key,
    ]
    latest_item = F.max(
        struct("effective_start_date", "item_id", "unit_price", "plans")
    )
    plan_cols = {
        "savings_plan_unit_price_1y": plan_price(col("plans"), ONE_YEAR),
        "savings_plan_term_1y": lit(ONE_YEAR),
        "savings_plan_unit_price_3y": plan_price(col("plans"), THREE_YEARS),
        "savings_plan_term_3y": lit(THREE_YEARS),
    }
    return (
        rates.filter("effective_start_date <= run_timestamp")
        .groupBy(*keys)
        .agg(latest_item.alias("newest"))
        .select(*keys, "newest.*")
        .withColumns(plan_cols)
    )


def effective_price_matrix(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Build the matrix from effective USD prices only, so price cuts appear immediately."""
    vms = archived_vms(read_input(spark, data_dir, SKU_RECORDS), subscription)
    return price_matrix(
        vms, get_effective_rates_in_currency(read_input(spark, data_dir, PRICE_ITEMS))
    )


def find_price_inversions(matrix: DataFrame) -> DataFrame:
    """Find each offer's measures that exceed their upper bound, where that bound is positive.

    Spot and commitment prices should not exceed on-demand, three-year prices should not exceed
    one-year, and Linux on-demand should not exceed Windows on-demand.
    """
    measure_pairs = [
        (f"{os_name}_{model}", f"{os_name}_{upper_bound}")
        for os_name in OPERATING_SYSTEMS
        for model, upper_bound in _UPPER_BOUND_PAIRS
    ]
    comparisons = explode_variants(
        {
            "measure_name": measure,
            "price": col(measure),
            "ceiling_name": upper_bound,
            "ceiling_price": col(upper_bound),
        }
        for measure, upper_bound in [
            *measure_pairs,
            ("linux_on_demand_cost", "windows_on_demand_cost"),
        ]
    )
    return (
        offer_values(matrix)
        .select(*_RUN_OFFER_KEY, comparisons)
        .filter("price > ceiling_price AND ceiling_price > 0")
    )


def price_inversions(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Report price inversions, such as spot above on-demand, that signal a misinterpreted rate."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    items = read_input(spark, data_dir, PRICE_ITEMS)
    return find_price_inversions(archived_matrix(records, items, subscription))
