"""Table definitions: name, schema and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass

# Ten decimal places fit hourly prices; fourteen integer digits fit byte counts.
DECIMAL = "decimal(24,10)"
# All timestamps are UTC and stored without a time zone, so the session time zone cannot shift them.
TIMESTAMP = "timestamp_ntz"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a name-to-type mapping as a DDL string, usable as a schema or inside ``struct<>``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema. ``partition_by`` names a timestamp or date column."""

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    file_format: str = "parquet"

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def rejects(self) -> "Table":
        """The matching quarantine table: parsed values, validation errors and the source JSON."""
        columns = {**self.columns, "faults": "string", "source_json": "string"}
        return Table(f"{self.name}_rejects", columns, self.partition_by)
