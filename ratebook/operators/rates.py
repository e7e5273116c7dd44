"""Normalize price items into typed rows of the rates table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ratebook.functions.values import parse_value
from ratebook.operators.faults import fault_sql, concat_faults
from ratebook.schemas.inputs import ITEM_FIELDS
from ratebook.schemas.rates import MAX_LENGTHS, RATE_COLUMNS

# Savings plans map to columns by array position, regardless of their actual term.
_PLAN_COLUMNS = {
    f"savings_plan_{field}_{suffix}": (position, field.replace("_", ""))
    for position, suffix in enumerate(("3y", "1y"))
    for field in ("unit_price", "retail_price", "term")
}


def item_field(rate_column: str) -> Column:
    """Return the price item field that maps to the given rates table column."""
    return expr(field_sql(rate_column))


def field_sql(rate_column: str, prefix: str = "") -> str:
    """Return the SQL for :func:`item_field`, prepending ``prefix`` to the source column name."""
    if rate_column in _PLAN_COLUMNS:
        position, field = _PLAN_COLUMNS[rate_column]
        return f"get({prefix}savingsplan, {position}).{field}"
    return prefix + rate_column.replace("_", "")


def normalize_items(items: DataFrame) -> DataFrame:
    """Convert each price item to a typed row, without a shuffle. Supports batch and streaming.

    Accepts archived items, whose numbers are already typed, or raw page items, whose values are all
    strings. Returns the rate columns, with ``run_ts`` renamed to ``run_timestamp``. ``faults``
    lists the validation errors that prevent a row from loading, and ``source`` holds the original
    item. Other columns pass through.
    """
    fields_df = items.selectExpr(
        *[name for name in items.columns if name not in ITEM_FIELDS],
        *[f"{field_sql(name)} AS {name}" for name in RATE_COLUMNS],
        f"struct({', '.join(ITEM_FIELDS)}) AS source",
    )
    source_types = dict(fields_df.dtypes)

    casts, faults = {}, []
    for name, dtype in RATE_COLUMNS.items():
        if name in MAX_LENGTHS:
            # Count code points only when the byte length already exceeds the limit.
            limit = MAX_LENGTHS[name]
            too_long = f"octet_length({name}) > {limit} AND length({name}) > {limit}"
            faults.append(fault_sql(name, too_long=too_long))
        elif source_types[name] != dtype:
            casts[name] = parse_value(col(f"_{name}"), dtype)
            faults.append(
                fault_sql(name, unreadable=f"{name} IS NULL AND _{name} IS NOT NULL")
            )

    raw_aliases = {name: f"_{name}" for name in casts}
    return (
        fields_df.withColumnsRenamed({**raw_aliases, "run_ts": "run_timestamp"})
        .withColumns(casts)
        .withColumn("faults", concat_faults(faults))
        .drop(*raw_aliases.values())
    )
