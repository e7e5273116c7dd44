"""Clear a table's run partitions before they are reloaded."""

from functools import reduce

from pyspark.sql import DataFrame

from ratebook.operators.runs import collect_distinct_runs
from ratebook.schemas.table import Table
from ratebook.sinks.warehouse import Edition


def clear_archived_runs(edition: Edition, table: Table, *archives: DataFrame) -> None:
    """Delete the partitions of all archived runs from a table and its quarantine table.

    Runs are taken from the archives rather than the new rows, so a run that now produces no rows is
    cleared too. The archives are not read if neither table exists yet.
    """
    existing_tables = [
        t for t in (table, table.rejects) if t.name in edition.table_names
    ]
    if existing_tables:
        runs = reduce(
            DataFrame.union, [archive.select("run_ts") for archive in archives]
        )
        edition.clear(*existing_tables, partitions=collect_distinct_runs(runs))
