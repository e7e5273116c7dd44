"""Helpers for the ``faults`` column, which lists validation errors that prevent loading a row.

The format is ``locations: not_single; vCPUs: repeated; ``, or an empty string for a valid row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, str_to_map


def fault_sql(field_name: str, **conditions: str) -> str:
    """Build SQL that returns a field's fault entry for the first matching condition, or null."""
    cases = [
        f"WHEN {sql} THEN '{field_name}: {reason}; '"
        for reason, sql in conditions.items()
    ]
    return f"CASE {' '.join(cases)} END"


def concat_faults(faults: Iterable[str]) -> Column:
    """Concatenate fault entries or existing fault columns into one string."""
    # Whole-stage codegen would fuse dozens of checks into one method too large to JIT-compile,
    # which runs several times slower. Operators containing a lambda are excluded from whole-stage
    # codegen and compiled per expression, so add a no-op lambda.
    codegen_barrier = "filter(CAST(array() AS array<string>), entry -> false)"
    return expr(f"concat_ws('', {', '.join([*faults, f'get({codegen_barrier}, 0)'])})")


def is_rejected() -> Column:
    """Return a predicate that is true for normalized rows with any fault."""
    return col("faults") != ""


def accepted(df: DataFrame) -> DataFrame:
    """Return the normalized rows that have no faults."""
    return df.filter(~is_rejected()).drop("faults", "source")


def explode_faults(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per fault, with ``keep_cols``, ``field_name`` and ``reason``."""
    reasons = str_to_map("faults", lit("; "), lit(": "))
    entries = df.select(*keep_cols, explode(reasons).alias("field_name", "reason"))
    return entries.filter(col("reason").isNotNull())
