"""Detect price anomalies by scoring each price against the value expected from the rest of the feed.

Log price is modelled as the sum of three effects: the *article* (product, size and unit), the
*variant* (purchase model, term, tier and currency) and the region. The effects are fitted with
Tukey's median polish, which is robust to the outliers being detected, so a price is flagged even if
it is wrong in every run.

Two more signals refine the score. Each price is compared with its *peers*, the prices for the same
article and variant in any region, and with the item's retail price, which works even without peers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    nullif,
    percentile,
    rint,
    struct,
    when,
    xxhash64,
)

from ratebook.operators.joins import Lookup
from ratebook.schemas.inputs import PRICE_ITEMS
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_input

# Anomaly threshold, in standard deviations.
MAX_SCORE = 6.0
# A zero price is normal if at least this share of prices for its service and variant is zero.
USUAL_FREE_SHARE = 0.1

# Log prices are quantized to thousandths. This bounds the number of distinct values, and therefore
# the memory needed for an exact median, regardless of group size.
_STEPS_PER_UNIT = 1_000
# Floor each variant's spread at 10% so that normal price steps are not flagged.
_MIN_SPREAD = 100
_MAD_SCALE_FACTOR = 1.4826
# Smallest peer group whose median is robust to a single outlier.
_MIN_PEERS = 3
_FACTORS = ("article", "variant", "region")
# Fit article effects first because they differ by orders of magnitude.
_SWEEPS = ("article", "variant", "article", "variant", "region")


def score_prices(items: DataFrame) -> DataFrame:
    """Return each item with its ``expected_price``, signed ``anomaly_score`` and anomaly flag.

    An anomaly's ``reason`` is ``no_price``, ``negative``, ``zero``, ``too_high`` or ``too_low``.
    Only positive prices are scored. The score measures deviation from the market price, unless the
    deviation from the item's own retail price is larger and also exceeds ``MAX_SCORE``.
    """
    base_cols = ("item_id", "run_ts", "unitprice")
    price = col("unitprice")
    features = items.select(*base_cols, "retailprice", *_factor_keys()).withColumns(
        {
            "log_price": _quantize_log_price(price),
            "log_retail": _quantize_log_price(col("retailprice")),
        }
    )
    # Deduplicate so that a price repeated across runs counts as one observation.
    observations = features.filter(price >= 0).select(
        *_FACTORS, "service", "log_price", "log_retail"
    )
    quotes = materialize(observations.distinct())

    effects = _fit_median_polish(quotes)
    peers = Lookup(_peer_effects(_with_fitted(quotes, effects)))
    quotes, features = (
        _join_lookup(_with_fitted(df, effects), peers, "article", "variant")
        for df in (quotes, features)
    )
    scored = _with_score(
        _join_lookup(features, Lookup(_compute_variant_baselines(quotes)), "variant")
    )
    return (
        _join_lookup(
            scored, Lookup(_compute_zero_price_shares(quotes)), "service", "variant"
        )
        .withColumn("reason", _anomaly_reason())
        .withColumn("is_anomaly", col("reason").isNotNull())
        .select(*base_cols, "expected_price", "anomaly_score", "is_anomaly", "reason")
    )


def _with_score(df: DataFrame) -> DataFrame:
    market_estimate = col("fitted") + coalesce("peer_effect", lit(0.0))
    peer_spread = greatest("peer_spread", "own_spread")
    spread = when(isnull("peer_effect"), col("spread")).otherwise(peer_spread)
    market_score = (col("log_price") - market_estimate) / spread

    retail_estimate = col("log_retail") + col("retail_gap")
    retail_score = (col("log_price") - retail_estimate) / _MIN_SPREAD

    use_retail = F.abs(retail_score) > greatest(F.abs(market_score), lit(MAX_SCORE))
    expected = when(use_retail, retail_estimate).otherwise(market_estimate)
    return df.withColumns(
        {
            "expected_price": exp(expected / _STEPS_PER_UNIT),
            "anomaly_score": when(use_retail, retail_score).otherwise(market_score),
        }
    )


def _anomaly_reason() -> Column:
    price = col("unitprice")
    score = col("anomaly_score")
    return (
        when(price.isNull(), "no_price")
        .when(price < 0, "negative")
        .when((price == 0) & (col("others_free") < USUAL_FREE_SHARE), "zero")
        .when(score > MAX_SCORE, "too_high")
        .when(score < -MAX_SCORE, "too_low")
    )


def _quantize_log_price(price: Column) -> Column:
    return when(price > 0, rint(log(price) * _STEPS_PER_UNIT))


def _peer_effects(quotes: DataFrame) -> DataFrame:
    """Compute the median and spread of the residuals for each sufficiently large peer group."""
    residual = col("log_price") - col("fitted")
    quartiles = percentile(residual, [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[index] for index in range(3))
    # In a small group, one outlier skews only the quartile on its side, so use the smaller gap.
    spread = least(median - q1, q3 - median) * _MAD_SCALE_FACTOR
    return (
        quotes.groupBy("article", "variant")
        .agg(
            when(count(residual) >= _MIN_PEERS, rint(median)).alias("peer_effect"),
            spread.alias("own_spread"),
        )
        .filter("peer_effect IS NOT NULL")
    )


def _compute_variant_baselines(quotes: DataFrame) -> DataFrame:
    """Compute each variant's spread around the fit and around peers, and its median retail gap."""

    def estimate_spread(residual: Column) -> Column:
        scaled_mad = F.median(F.abs(residual)) * _MAD_SCALE_FACTOR
        return greatest(scaled_mad, lit(_MIN_SPREAD))

    log_price = col("log_price")
    return quotes.groupBy("variant").agg(
        estimate_spread(log_price - col("fitted")).alias("spread"),
        estimate_spread(log_price - col("fitted") - col("peer_effect")).alias(
            "peer_spread"
        ),
        F.median(log_price - col("log_retail")).alias("retail_gap"),
    )


def _compute_zero_price_shares(quotes: DataFrame) -> DataFrame:
    """Compute the share of zero prices per service and variant, excluding the zero being scored."""
    zero_share = (count_if(isnull("log_price")) - 1) / count("*")
    return quotes.groupBy("service", "variant").agg(zero_share.alias("others_free"))


def _fit_median_polish(quotes: DataFrame) -> dict[str, Lookup]:
    """Fit each factor's effects in turn as the median residuals left by the other factors."""
    effects = {}
    for factor in _SWEEPS:
        effects.pop(factor, None)
        effect = rint(F.median(col("log_price") - col("fitted"))).alias("effect")
        effects[factor] = Lookup(
            _with_fitted(quotes, effects).groupBy(factor).agg(effect)
        )
    return effects


def _join_lookup(df: DataFrame, lookup: Lookup, *join_keys: str) -> DataFrame:
    return lookup.attach(df, join_keys, "left", spread_by=df.columns)


def _with_fitted(df: DataFrame, effects: Mapping[str, Lookup]) -> DataFrame:
    df = df.withColumn("fitted", lit(0.0))
    for factor, lookup in effects.items():
        fitted = col("fitted") + col("effect")
        df = (
            _join_lookup(df, lookup, factor).withColumn("fitted", fitted).drop("effect")
        )
    return df


def _factor_keys() -> list[Column]:
    size = coalesce(nullif("armskuname", lit("")), "skuname")
    sku_name = col("skuname")
    variant = struct(
        "type",
        "reservationterm",
        "tierminimumunits",
        "currencycode",
        sku_name.rlike("(?i)spot"),
        sku_name.rlike("(?i)priority"),
    )
    return [
        xxhash64("productid", size, "unitofmeasure").alias("article"),
        xxhash64(variant).alias("variant"),
        xxhash64("armregionname").alias("region"),
        xxhash64("servicename").alias("service"),
    ]


def rate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for each kind of price item and flag likely errors in the feed."""
    return score_prices(read_input(spark, data_dir, PRICE_ITEMS))
