"""Reports on how the price matrix classifies price items and which prices its rules mask."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, countDistinct

from ratebook.defaults import SUBSCRIPTION
from ratebook.functions import prices
from ratebook.functions.prices import ONE_YEAR, THREE_YEARS
from ratebook.functions.values import is_non_empty
from ratebook.operators.catalog import get_regional_listings, filter_resource_records
from ratebook.operators.joins import salted_join
from ratebook.operators.rates import item_field
from ratebook.schemas.catalog import VIRTUAL_MACHINES
from ratebook.schemas.inputs import PRICE_ITEMS, SKU_RECORDS
from ratebook.sources.inputs import read_input


def classify_items(items: DataFrame) -> DataFrame:
    """Classify each item by OS and purchase model. Flags may overlap and are never null."""
    price_type = col("type")
    sku_name = col("skuname")
    token_count = col("token_count")
    term_1y = item_field("savings_plan_term_1y")
    term_3y = item_field("savings_plan_term_3y")
    flags = {
        "is_on_demand": prices.is_on_demand(price_type, sku_name, token_count),
        "is_spot": prices.is_spot(price_type, sku_name, token_count),
        "is_savings_1y": prices.is_savings_plan(price_type, term_1y, ONE_YEAR),
        "is_savings_3y": prices.is_savings_plan(price_type, term_3y, THREE_YEARS),
        "is_reserved_1y": prices.is_reservation(
            price_type, col("reservationterm"), ONE_YEAR
        ),
        "is_reserved_3y": prices.is_reservation(
            price_type, col("reservationterm"), THREE_YEARS
        ),
    }
    return items.withColumn("token_count", prices.token_count(sku_name)).select(
        "item_id",
        prices.operating_system(col("productname")).alias("os"),
        "token_count",
        *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()],
    )


def rate_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every price item with its operating system and matching purchase models."""
    return classify_items(read_input(spark, data_dir, PRICE_ITEMS))


def extract_plans_by_term(items: DataFrame) -> DataFrame:
    """Extract savings plan prices by term. ``missed_*`` flags those a positional lookup misses."""

    def is_missed(price_col: str, term_field: str, term: str) -> Column:
        return col(price_col).isNotNull() & ~item_field(term_field).eqNullSafe(term)

    plans = col("savingsplan")
    prices_by_term = {
        "price_1_year": prices.plan_price(plans, ONE_YEAR),
        "price_3_years": prices.plan_price(plans, THREE_YEARS),
    }
    return (
        items.filter(array_size(plans) > 0)
        .withColumns(prices_by_term)
        .select(
            "item_id",
            *prices_by_term,
            is_missed("price_1_year", "savings_plan_term_1y", ONE_YEAR).alias(
                "missed_1_year"
            ),
            is_missed("price_3_years", "savings_plan_term_3y", THREE_YEARS).alias(
                "missed_3_years"
            ),
        )
    )


def savings_plans_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report savings plan prices by term and flag those missed by a lookup on array position."""
    return extract_plans_by_term(read_input(spark, data_dir, PRICE_ITEMS))


def find_conflicting_prices(items: DataFrame) -> DataFrame:
    """Find offers with more than one distinct on-demand price per run and operating system."""
    sku_name = col("skuname")
    return (
        items.withColumn("os", prices.operating_system(col("productname")))
        .filter(col("os").isNotNull() & col("unitprice").isNotNull())
        .filter(is_non_empty(col("armskuname")) & is_non_empty(col("armregionname")))
        .filter(
            prices.is_on_demand(col("type"), sku_name, prices.token_count(sku_name))
        )
        .groupBy("run_ts", "armskuname", "armregionname", "os")
        .agg(
            count("*").alias("item_count"),
            countDistinct("unitprice").alias("price_count"),
            countDistinct("currencycode").alias("currency_count"),
            F.min("unitprice").alias("lowest_price"),
            F.max("unitprice").alias("highest_price"),
        )
        .filter("price_count > 1")
    )


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting on-demand prices that the matrix masks by taking the maximum."""
    return find_conflicting_prices(read_input(spark, data_dir, PRICE_ITEMS))


def join_vms_to_rates(
    records: DataFrame, items: DataFrame, subscription: str
) -> DataFrame:
    """Join VM records to price items on run, size and region."""
    vms = get_regional_listings(
        filter_resource_records(records, VIRTUAL_MACHINES, subscription)
    )
    hourly_price = prices.hourly_price(
        col("type"), col("reservationterm"), col("unitprice")
    )
    rates = items.select(
        "item_id",
        "run_ts",
        col("armskuname").alias("name"),
        col("armregionname").alias("location"),
        "type",
        hourly_price.alias("hourly_price"),
    )
    join_keys = ["run_ts", "name", "location"]
    joined = salted_join(vms.select("record_id", *join_keys), rates, join_keys)
    return joined.select("record_id", *rates.columns)


def vm_rates_join(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """List every rate of each VM record as an hourly price, as a drill-down for the matrix."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    return join_vms_to_rates(
        records, read_input(spark, data_dir, PRICE_ITEMS), subscription
    )
