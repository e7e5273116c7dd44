"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place leaves a table empty when the job fails, and cannot update several
tables atomically. Here Spark writes every change to a new folder. A numbered JSON commit file,
written last, lists each table's folders in that *edition* (version). Readers use the latest one.

    <root>/_editions/0000000007.json
    <root>/<table>/write=<id>/run_timestamp=<run>/part-*.parquet

Files are never overwritten or deleted, so in-flight reads are unaffected by a commit. A warehouse
supports one writer at a time; a conflicting commit fails instead of overwriting the earlier one.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import asdict
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    to_json,
    when,
)

from ratebook.operators.faults import is_rejected
from ratebook.schemas.table import Table
from ratebook.sinks.files import Location
from ratebook.sinks.folders import write_partitioned
from ratebook.sinks.scratch import create_scratch_folder

_log = logging.getLogger(__name__)


class RejectedRowsError(ValueError):
    """Raised when a strict load finds invalid rows, invalid documents or missing pages."""


class Warehouse:
    """The tables stored under ``root``, which defaults to a scratch folder, e.g. for a dry run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or create_scratch_folder(spark))
        self.editions_folder = self.root / "_editions"

    def current(self) -> "Edition":
        """Return the latest committed edition."""
        # Edition numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while self.edition_file(upper_bound).exists():
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self.edition_file(n).exists()
        )
        return self.edition(latest)

    def edition(self, number: int) -> "Edition":
        """Return the edition with the given number. Edition 0 is the empty warehouse."""
        if not number:
            return Edition(self, {"number": 0, "tables": {}, "notes": {}})
        return self._open(self.edition_file(number))

    def edition_file(self, number: int) -> Location:
        """Return the location of an edition's commit file. Creating it commits the edition."""
        return self.editions_folder / f"{number:010d}.json"

    def read(self, table: Table | str) -> DataFrame:
        """Read a table from the latest committed edition."""
        return self.current().read(table)

    @contextmanager
    def update(self) -> Iterator["Edition"]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        edition = self.current()
        yield edition
        edition.publish()

    def update_in_steps(
        self,
        attempt_id: str,
        steps: Mapping[str, Callable[["Edition"], None]],
        stop_after: str | None = None,
    ) -> None:
        """Run named steps as one resumable transaction and commit after the last step.

        Uncommitted state is checkpointed after every step. A retry with the same ``attempt_id``
        skips the completed steps, provided that nothing was committed in between.
        """
        if stop_after is not None and stop_after not in steps:
            raise ValueError(f"There is no step {stop_after}, only {', '.join(steps)}")
        edition = self.current()
        checkpoint_dir = self._drafts(edition) / attempt_id
        for name, step in steps.items():
            checkpoint = checkpoint_dir / f"{name}.json"
            if checkpoint.exists():
                edition = self._open(checkpoint)
            else:
                step(edition)
                checkpoint.create_text(json.dumps(edition.state))
            if name == stop_after:
                return
        edition.publish()

    def create(self, *tables: Table) -> None:
        """Create and commit an empty table for each of ``tables`` that does not exist."""
        edition = self.current()
        existing_names = edition.table_names
        for table in tables:
            edition.create(table)
        if edition.table_names != existing_names:
            edition.publish()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, commit, and return the committed table."""
        with self.update() as edition:
            edition.replace(table, df)
        return edition.read(table)

    def unused_folders(self) -> list[str]:
        """List write folders not referenced by the latest edition or a resumable checkpoint."""
        editions = [self.current()]
        drafts_dir = self._drafts(editions[0])
        for attempt_id in drafts_dir.names():
            editions += [
                self._open(drafts_dir / attempt_id / n)
                for n in (drafts_dir / attempt_id).names()
            ]

        unused = []
        for name in self.root.names():
            used = {
                folder.split("/")[1]
                for edition in editions
                for folder in edition.folders(name)
            }
            writes = {
                write
                for write in (self.root / name).names()
                if write.startswith("write=")
            }
            unused += [f"{self.root}/{name}/{write}" for write in writes - used]
        return sorted(unused)

    def _drafts(self, edition: "Edition") -> Location:
        return self.root / f"_drafts/{edition.state['number']:010d}"

    def _open(self, edition_file: Location) -> "Edition":
        return Edition(self, json.loads(edition_file.read_text()))


class Edition:
    """A consistent version of all tables. Changes are hidden from readers until :meth:`publish`.

    Multiple threads may modify it concurrently, as long as they write to different tables.
    """

    def __init__(self, warehouse: Warehouse, state: dict):
        self.spark = warehouse.spark
        self.state = state
        self._warehouse = warehouse
        self._root = warehouse.root
        self._tables = state["tables"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata committed with the tables, such as a stream's last batch ID."""
        return self.state["notes"]

    @property
    def table_names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._tables)

    def definition(self, name: str) -> Table:
        """Return the stored definition of the named table."""
        if name not in self._tables:
            raise LookupError(f"There is no table {name} in {self._root}")
        return Table(**self._tables[name]["definition"])

    def folders(self, name: str) -> list[str]:
        """Return a table's folders relative to the root, or an empty list if it does not exist."""
        return self._tables[name]["folders"] if name in self._tables else []

    def read(self, table: Table | str, since: "Edition | None" = None) -> DataFrame:
        """Read a table, or only the data written to it ``since`` an earlier edition.

        A :class:`Table` is read with its own schema, a table name with the stored schema. Filters
        on the partition column benefit from partition pruning.
        """
        stored = self.definition(table if isinstance(table, str) else table.name)
        requested = stored if isinstance(table, str) else table
        old_folders = set(since.folders(stored.name) if since else ())
        paths = [
            f"{self._root}/{f}"
            for f in self.folders(stored.name)
            if f not in old_folders
        ]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in requested.columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return (
            self.spark.read.schema(requested.schema)
            .option(
                "basePath",
                f"{self._root}/{self.folders(stored.name)[0].partition('/')[0]}",
            )
            .load(paths, stored.file_format)
            .selectExpr(*requested.columns)
        )

    def create_views(self) -> None:
        """Register every table as a Spark SQL temporary view of the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def partitions(self, table: Table) -> list[datetime]:
        """Return the sorted values of the table's non-empty partitions."""
        return sorted(
            {_parse_partition_timestamp(folder) for folder in self.folders(table.name)}
        )

    def create(self, table: Table) -> dict:
        """Create the table if it does not exist. Schemas are fixed, so a mismatch is an error."""
        definition = asdict(table)
        empty_entry = {"definition": definition, "folders": [], "next_id": 1}
        entry = self._tables.setdefault(table.name, empty_entry)
        if entry["definition"] != definition:
            raise ValueError(
                f"Table {table.name} in {self._root} has another definition"
            )
        return entry

    def clear(self, *tables: Table, partitions: Iterable[date] | None = None) -> None:
        """Truncate the tables, or drop only the given partitions."""
        if partitions is not None:
            partitions = {datetime.fromisoformat(str(value)) for value in partitions}
        for table in tables:
            entry = self.create(table)
            entry["folders"] = [
                folder
                for folder in entry["folders"]
                if partitions is not None
                and _parse_partition_timestamp(folder) not in partitions
            ]
            if not entry["folders"]:
                entry["next_id"] = 1

    def append(
        self, table: Table, df: DataFrame, new_id: str | None = None, **options: object
    ) -> None:
        """Append rows to a table without rewriting its existing files.

        ``new_id`` names a column to fill with surrogate keys unique within the table. ``options``,
        such as ``compression``, are passed to :func:`~ratebook.sinks.folders.write_partitioned`.
        """
        folder = _new_write_path(table)
        if table.rejects.name in self._tables:
            # Spark's partition discovery requires all of a table's folders to have the same depth.
            folder += "/outcome=accepted"
        with (
            self._numbered(table, df, new_id) if new_id else nullcontext(df)
        ) as output_df:
            self._write(table, _conform_to_schema(output_df, table), folder, **options)
        self._register(table, folder)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.clear(table)
        self.append(table, df)

    def compact(self, table: Table) -> None:
        """Compact a table into fewer, larger files. Preserves rows and IDs, but not row order."""
        df = self.read(table)
        partition_cols = [table.partition_by] if table.partition_by else []
        self._tables[table.name]["folders"] = []
        self.append(table, df.hint("rebalance", *partition_cols))

    def load(
        self,
        table: Table,
        normalized_df: DataFrame,
        strict: bool = False,
        new_id: str = "id",
        aside: str | None = None,
    ) -> DataFrame | None:
        """Append valid rows to the table and invalid rows to its quarantine table in one pass.

        Every row gets a surrogate key in ``new_id``. With ``strict``, any invalid row raises
        :class:`RejectedRowsError`. Rows with a non-null struct in the ``aside`` column go to a side
        output in the same pass instead of either table, and their struct fields are returned.
        """
        folder = _new_write_path(table)
        metrics = Observation()
        extra_cols = [aside] if aside else []
        outcome = col("outcome")
        routing_cols = {
            "source_json": when(is_rejected(), to_json("source")),
            "outcome": when(isnotnull(aside) if aside else lit(False), "aside")
            .when(is_rejected(), "rejected")
            .otherwise("accepted"),
        }
        with self._numbered(table, normalized_df, new_id) as keyed_df:
            routed_df = _conform_to_schema(
                keyed_df.withColumns(routing_cols),
                table.rejects,
                "outcome",
                *extra_cols,
            )
            total_count = count_if(outcome != "aside")
            rejected_count = count_if(outcome == "rejected")
            observed_df = routed_df.observe(
                metrics, total_count.alias("all"), rejected_count.alias("bad")
            )
            self._write(table, observed_df, folder, "outcome")

        summary = f"{metrics.get['bad']} of {metrics.get['all']} rows for {table.name} are rejected"
        if strict and metrics.get["bad"]:
            raise RejectedRowsError(
                f"{summary}; see {self._root}/{folder}/outcome=rejected"
            )
        _log.info(summary)
        self._register(table, f"{folder}/outcome=accepted")
        self._register(table.rejects, f"{folder}/outcome=rejected")
        if not aside:
            return None
        written_df = self.spark.read.schema(routed_df.schema).parquet(
            str(self._root / folder)
        )
        return written_df.filter(outcome == "aside").select(f"{aside}.*")

    def publish(self) -> None:
        """Commit this state as the next edition, making it visible to readers."""
        self.state["number"] += 1
        commit_file = self._warehouse.edition_file(self.state["number"])
        try:
            commit_file.create_text(json.dumps(self.state, indent=1))
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job published to {self._root} meanwhile"
            ) from error

    @contextmanager
    def _numbered(
        self, table: Table, df: DataFrame, id_col: str
    ) -> Iterator[DataFrame]:
        """Yield ``df`` with surrogate keys for the block to write, then advance ``next_id``."""
        entry, metrics = self.create(table), Observation()
        keyed_df = df.withColumn(
            id_col, monotonically_increasing_id() + entry["next_id"]
        )
        yield keyed_df.observe(metrics, F.max(id_col).alias("last_id"))
        if metrics.get["last_id"] is not None:
            entry["next_id"] = metrics.get["last_id"] + 1

    def _write(
        self,
        table: Table,
        df: DataFrame,
        folder: str,
        *routing_cols: str,
        **options: object,
    ) -> None:
        self.create(table)
        partition_cols = (
            [*routing_cols, table.partition_by]
            if table.partition_by
            else list(routing_cols)
        )
        write_partitioned(
            df, str(self._root / folder), partition_cols, table.file_format, **options
        )

    def _register(self, table: Table, folder: str) -> None:
        names = (self._root / folder).names()
        folders = self.create(table)["folders"]
        if table.partition_by:
            folders.extend(f"{folder}/{name}" for name in sorted(names))
        elif any(names):
            folders.append(folder)


def _new_write_path(table: Table) -> str:
    return f"{table.name}/write={uuid.uuid4()}"


def _conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    ]
    return df.selectExpr(*cast_exprs, *extra_cols)


def _parse_partition_timestamp(folder: str) -> datetime:
    return datetime.fromisoformat(unquote(folder.rpartition("=")[2]))
