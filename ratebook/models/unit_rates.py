"""Unit rates per vCPU, GB of memory and GPU, estimated from VM prices."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.offers import SHAPE_COLUMNS, buyable_offers
from ratebook.operators.regression import fit_ridge
from ratebook.sources.inputs import read_history


def fit_unit_rates(history: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit hourly unit rates to each region's Linux on-demand prices using ridge regression.

    Each offer in each snapshot is one observation. The L2 penalty ensures a unique solution when
    resources are collinear, and yields a GPU rate of 0 in regions without GPUs.
    """
    rates = fit_ridge(
        buyable_offers(history), ["location"], SHAPE_COLUMNS, "price", penalty
    )
    return rates.toDF(
        "location", "observation_count", "vcpu_rate", "memory_rate", "gpu_rate"
    )


def resource_unit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly cost of a vCPU, a GB of memory and a GPU in each region."""
    return fit_unit_rates(read_history(spark, data_dir))
