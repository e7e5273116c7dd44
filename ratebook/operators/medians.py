"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, median, percentile_approx, when

from ratebook.operators.joins import lookup_table
from ratebook.operators.sizing import get_max_group_size

# Maximum distinct values held in memory per group and column when computing a median.
MAX_IN_MEMORY_VALUES = 100_000


def aggregate_with_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
    held_values: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Compute the exact ``median_<column>`` of double columns per group, plus other aggregates.

    Spark's built-in median holds all of a group's distinct values in one task. Clamping values to
    bounds around the median leaves it unchanged, so for large groups a quantile sketch first finds
    bounds that contain few values. Group keys must not be null. The input is scanned up to three
    times.
    """
    values = {name: col(name) for name in columns}
    max_group_size = get_max_group_size(df, group_cols)
    if max_group_size > held_values:
        # Request quantiles two rank errors from the median, so the bounds fall within three.
        accuracy = 6 * (max_group_size // held_values + 1)
        quantiles = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
        bounds = df.groupBy(*group_cols).agg(
            *[
                percentile_approx(name, quantiles, accuracy).alias(f"_{name}")
                for name in columns
            ]
        )
        df = df.join(lookup_table(bounds), list(group_cols))
        values = {
            name: _clamp(value, col(f"_{name}")) for name, value in values.items()
        }

    medians = [median(value).alias(f"median_{name}") for name, value in values.items()]
    return df.groupBy(*group_cols).agg(*medians, *aggregates)


def _clamp(value: Column, bounds: Column) -> Column:
    low, high = bounds[0], bounds[1]
    return when(value < low, low).when(value > high, high).otherwise(value)
