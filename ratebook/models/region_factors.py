"""Estimate each region's price markup, controlling for the mix of instance sizes it sells.

The model is log price = size effect + region effect, fitted by least squares. Eliminating the size
effects leaves one equation per region, solved with the conjugate gradient method. Each iteration is
one Spark pass over the offers, and only per-region values are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    collect_list,
    count,
    explode,
    lit,
    log,
    struct,
    xxhash64,
)

from ratebook.operators.components import connected_components
from ratebook.operators.offers import positive_prices
from ratebook.schemas.matrix import OFFER_KEY
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_history

# Convergence threshold on the largest absolute error in any region's mean log price.
_TOLERANCE = 1e-12


def fit_region_factors(history: DataFrame) -> DataFrame:
    """Return each region's Linux on-demand ``price_factor`` and its ``observation_count``.

    Factors multiply to 1 across regions that share instance sizes, directly or transitively.
    """
    offers = materialize(
        positive_prices(history, "linux_on_demand_cost")
        .groupBy(*OFFER_KEY)
        .agg(count("*").alias("seen"), avg(log("price")).alias("log_price"))
        .withColumn("region", xxhash64("location"))
    )
    regions = offers.groupBy("location", "region").agg(
        F.sum("seen").alias("observation_count")
    )
    region_counts = regions.drop("location").toArrow().sort_by("region")
    if not len(region_counts):
        return regions.drop("region").withColumn("price_factor", lit(1.0))
    ids, counts = (column.to_numpy() for column in region_counts.columns)

    offer = struct("region", "seen", "log_price")
    sizes = materialize(offers.groupBy("name").agg(collect_list(offer).alias("offers")))
    effects = _solve_conjugate_gradient(
        lambda x: _sum_region_residuals(sizes, ids, x),
        _sum_region_residuals(sizes, ids, None),
        counts,
    )

    # Effects are only determined up to a constant per connected component, so center each on 0.
    edges = sizes.select(
        array_min("offers.region").alias("first"), explode("offers.region")
    )
    nodes, roots = (
        column.to_numpy() for column in connected_components(edges).toArrow().columns
    )
    component = np.arange(len(ids))
    component[np.searchsorted(ids, nodes)] = np.searchsorted(ids, roots)
    effects -= (
        np.bincount(component, effects)[component] / np.bincount(component)[component]
    )

    factors = pa.table({"region": ids, "price_factor": np.exp(effects)})
    return regions.join(history.sparkSession.createDataFrame(factors), "region").drop(
        "region"
    )


def _sum_region_residuals(
    sizes: DataFrame, ids: np.ndarray, effects: np.ndarray | None
) -> np.ndarray:
    """Demean log prices (or ``effects``, if given) by size and return weighted sums per region."""

    def demean_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_idx = pc.list_parent_indices(batch["offers"]).to_numpy()
            region, n_obs, log_price = (
                c.to_numpy() for c in batch["offers"].flatten().flatten()
            )
            region_idx = np.searchsorted(ids, region)
            value = log_price if effects is None else effects[region_idx]
            mean = np.bincount(size_idx, n_obs * value) / np.bincount(size_idx, n_obs)
            yield pa.record_batch(
                {"place": region_idx, "excess": n_obs * (value - mean[size_idx])}
            )

    residual_sums = (
        sizes.select("offers")
        .mapInArrow(demean_by_size, "place long, excess double")
        .groupBy("place")
        .agg(F.sum("excess").alias("excess"))
    )
    return residual_sums.toArrow().sort_by("place")["excess"].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], residual: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve the system by conjugate gradient, preconditioned by per-region observation counts."""
    solution = np.zeros(len(counts))
    direction = residual / counts
    while np.abs(residual / counts).max() > _TOLERANCE:
        product = matvec(direction)
        norm = residual @ (residual / counts)
        step = norm / (direction @ product)
        solution += step * direction
        residual = residual - step * product
        direction = (
            residual / counts + direction * (residual @ (residual / counts)) / norm
        )
    return solution


def region_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regional markups, controlling for size mix even if no region sells every size."""
    return fit_region_factors(read_history(spark, data_dir))
