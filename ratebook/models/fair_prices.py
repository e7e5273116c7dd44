"""Estimate a fair Linux on-demand price for each offer from its resources and region.

Log price is modelled as linear in the log resources, plus a regional markup. Instance sizes are
assigned to folds by name, and each fold is predicted by a model trained only on the other folds, so
a size's own prices never leak into its estimate. All fold models are fitted in a single pass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    percentile_approx,
    pmod,
    sequence,
    sign,
    when,
)

from ratebook.models.scores import publish_score
from ratebook.operators.joins import lookup_table
from ratebook.operators.offers import get_latest_values
from ratebook.operators.regression import fit_ridge, prediction
from ratebook.schemas.matrix import OFFER_KEY
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_history

FOLDS = 5

_FEATURES = {
    "constant": "1D",
    "log_vcpus": "ln(vcpus)",
    "log_memory": "ln(instance_memory)",
    "log_gpus": "log1p(gpus)",
    "gpu_density": "sqrt(log1p(gpus / vcpus))",
}
_PENALTY = 0.01
# Exceeds any price a decimal column can hold; keeps extreme extrapolations positive and finite.
_MAX_LOG_PRICE = 50.0


def estimate_prices(history: DataFrame) -> DataFrame:
    """Return each offer's latest ``price``, if any, and its out-of-fold ``estimated_price``."""
    offers = materialize(_get_latest_offers(history))
    has_price = col("price").isNotNull()
    # Put one priced size in its own fold. This gives every size training data whenever another
    # size has a price, even if all names hash to the same fold.
    isolated_size = offers.filter(has_price).agg(F.min("name")).first()[0]
    fold = when(col("name") == isolated_size, FOLDS).otherwise(
        pmod(F.hash("name"), FOLDS)
    )
    offers = offers.withColumns(
        {"fold": fold, **{n: expr(e) for n, e in _FEATURES.items()}}
    )

    other_folds = array_remove(sequence(lit(0), lit(FOLDS)), col("fold"))
    training = offers.filter(has_price).select(
        explode(other_folds).alias("fold"),
        "location",
        *_FEATURES,
        log("price").alias("target"),
    )
    weights = lookup_table(
        fit_ridge(training, ["fold"], list(_FEATURES), "target", _PENALTY)
    )
    markups = (
        training.join(weights, "fold")
        .groupBy("fold", "location")
        .agg(
            (F.sum(col("target") - prediction(_FEATURES)) / (count("*") + 1)).alias(
                "markup"
            )
        )
    )

    log_price = prediction(_FEATURES) + coalesce(F.round("markup", 9), lit(0.0))
    clipped = when(F.abs(log_price) > _MAX_LOG_PRICE, sign(log_price) * _MAX_LOG_PRICE)
    return (
        offers.join(weights, "fold", "left")
        .join(lookup_table(markups), ["fold", "location"], "left")
        .select(
            *OFFER_KEY,
            "price",
            exp(clipped.otherwise(log_price)).alias("estimated_price"),
        )
    )


def _get_latest_offers(history: DataFrame) -> DataFrame:
    columns = ["vcpus", "instance_memory", "instance_storage", "linux_on_demand_cost"]
    return (
        get_latest_values(history, OFFER_KEY, columns)
        .filter("vcpus > 0 AND instance_memory > 0")
        .selectExpr(
            *OFFER_KEY,
            "vcpus",
            "instance_memory",
            "CAST(greatest(instance_storage, 0) AS double) AS gpus",
            "IF(linux_on_demand_cost > 0, linux_on_demand_cost, NULL) AS price",
        )
    )


def compute_holdout_error(estimates: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile relative error over offers that have a price."""
    relative_error = F.abs(col("estimated_price") / col("price") - 1)
    return estimates.agg(
        count(relative_error).alias("priced_offers"),
        percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        percentile_approx(relative_error, 0.9).alias("p90_relative_error"),
    )


def price_estimator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a fair price for every offer, and publish the error on held-out sizes."""
    estimates = materialize(estimate_prices(read_history(spark, data_dir)))
    publish_score("price_estimator_error", compute_holdout_error(estimates), output_dir)
    return estimates
