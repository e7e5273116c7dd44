"""List, filter and pair up archived runs and runs marked complete by a manifest."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from ratebook.functions.values import time_literal
from ratebook.operators.projection import explode_variants
from ratebook.operators.sizing import collect_bounded
from ratebook.schemas.table import TIMESTAMP

# Allows for more than a century of twice-daily runs.
MAX_RUNS = 100_000


def collect_distinct_runs(df: DataFrame, column: str = "run_ts") -> list[datetime]:
    """Collect the distinct run timestamps in chronological order."""
    return sorted(
        run for (run,) in collect_bounded(df.select(column).distinct(), MAX_RUNS)
    )


def collect_manifest_runs(deliveries: DataFrame) -> list[datetime]:
    """Collect each manifest's run in completion order. Replayed runs appear more than once."""
    manifests = collect_bounded(
        deliveries.select("completed_at", "run_ts").distinct(), MAX_RUNS
    )
    return [run for _, run in sorted(manifests)]


def filter_by_runs(
    df: DataFrame, runs: Iterable[datetime], column: str = "run_ts"
) -> DataFrame:
    """Filter to the given runs, using a predicate that can be pushed down to the scan."""
    return df.filter(col(column).isin([time_literal(run) for run in runs]))


def build_run_calendar(df: DataFrame, column: str = "run_ts") -> DataFrame:
    """Return one row per run with its zero-based ``run_no``, ``previous_run`` and ``next_run``.

    The result has a broadcast hint, which is safe because the run count is bounded. A shuffle join
    on the run would send all of a run's rows to a single task.
    """
    literals = ", ".join(
        f"'{run.isoformat()}'" for run in collect_distinct_runs(df, column)
    )
    calendar = (
        df.sparkSession.sql(
            f"SELECT CAST(array({literals}) AS array<{TIMESTAMP}>) AS runs"
        )
        .selectExpr("runs", f"posexplode(runs) AS (run_no, {column})")
        .selectExpr(
            column,
            "run_no",
            "get(runs, run_no - 1) AS previous_run",
            "get(runs, run_no + 1) AS next_run",
        )
    )
    return broadcast(calendar)


def assign_run_comparisons(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Assign archived rows to comparisons between consecutive completed runs.

    A comparison is keyed by ``run_ts`` and ``previous_run``. ``is_new`` is true in the comparison
    for a row's own run and false in the next run's, so one aggregation can compare all the pairs.
    """
    sides = [
        {"own_run": col("previous_run"), "is_new": False},
        {"own_run": col("run_ts"), "is_new": True},
    ]
    comparisons = build_run_calendar(deliveries).filter("previous_run IS NOT NULL")
    sides_df = comparisons.select("run_ts", "previous_run", explode_variants(sides))
    return (
        df.withColumnRenamed("run_ts", "own_run")
        .join(sides_df, "own_run")
        .drop("own_run")
    )
