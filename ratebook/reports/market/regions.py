"""Price comparisons across regions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    log,
    when,
)

from ratebook.operators.offers import offer_values, positive_prices
from ratebook.operators.projection import record
from ratebook.schemas.matrix import OPERATING_SYSTEMS
from ratebook.sources.inputs import read_history


def find_cheapest_regions(history: DataFrame) -> DataFrame:
    """Return the cheapest region and the on-demand price range per snapshot, VM size and OS."""

    def aggregate_price_range(os_name: str) -> Column:
        price = col(f"{os_name}_on_demand_cost")
        positive_price = when(price > 0, price)
        cheapest = F.min(when(price > 0, record(price=price, location=col("location"))))
        return record(
            os=os_name,
            cheapest_location=cheapest["location"],
            lowest_price=cheapest["price"],
            highest_price=F.max(positive_price),
            location_count=count(positive_price),
        )

    return (
        offer_values(
            history, [f"{os_name}_on_demand_cost" for os_name in OPERATING_SYSTEMS]
        )
        .groupBy("run_timestamp", "name")
        .agg(array(*map(aggregate_price_range, OPERATING_SYSTEMS)).alias("systems"))
        .select("run_timestamp", "name", inline("systems"))
        .filter("location_count > 0")
    )


def cheapest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest region for each VM size and operating system."""
    return find_cheapest_regions(read_history(spark, data_dir))


def compute_regional_index(history: DataFrame) -> DataFrame:
    """Compute a price index per snapshot and region.

    The index is the geometric mean of each size's price divided by its lowest price in any region.
    Uses Linux on-demand prices, and only sizes sold in at least two regions.
    """
    size_window = Window.partitionBy("run_timestamp", "name")
    price = col("price")
    lowest_price = col("lowest_price")
    return (
        positive_prices(history, "linux_on_demand_cost")
        .withColumn("lowest_price", F.min(price).over(size_window))
        .withColumn("region_count", count("*").over(size_window))
        .filter("region_count > 1")
        .groupBy("run_timestamp", "location")
        .agg(
            count("*").alias("size_count"),
            count_if(price == lowest_price).alias("cheapest_count"),
            exp(avg(log(price.cast("double") / lowest_price.cast("double")))).alias(
                "price_index"
            ),
        )
    )


def regional_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's price level relative to the cheapest region for each VM size."""
    return compute_regional_index(read_history(spark, data_dir))
