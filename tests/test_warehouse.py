"""Tests for atomic table publishing in the warehouse."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ratebook.schemas.table import TIMESTAMP, Table
from ratebook.sinks.files import Location
from ratebook.sinks.scratch import (
    materialize,
    materialize_and_cleanup,
    create_scratch_folder,
)
from ratebook.sinks.warehouse import Warehouse
from tests.builders import day, make_df
from tests.support import with_task_failure, values

NOTES_TABLE = Table(
    "notes",
    {"text": "string", "run_timestamp": TIMESTAMP},
    partition_by="run_timestamp",
)
OTHER_TABLE = Table("other", NOTES_TABLE.columns)


@pytest.fixture
def notes(spark):
    def make_notes_df(**run_days):
        return make_df(
            spark,
            NOTES_TABLE,
            [{"text": t, "run_timestamp": day(n)} for t, n in run_days.items()],
        )

    return make_notes_df


def test_creates_empty_table_with_schema(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(NOTES_TABLE)
    warehouse.create(NOTES_TABLE)
    assert warehouse.read(NOTES_TABLE).collect() == []
    assert dict(warehouse.read(NOTES_TABLE).dtypes) == NOTES_TABLE.columns


def test_create_preserves_existing_rows_and_rejects_schema_mismatch(warehouse, notes):
    warehouse.replace(NOTES_TABLE, notes(a=1))
    warehouse.create(NOTES_TABLE)
    assert values(warehouse.read(NOTES_TABLE), "text") == ["a"]
    with pytest.raises(ValueError, match="another definition"):
        warehouse.create(Table("notes", {"text": "string"}))


def test_multi_table_update_rolls_back_on_write_failure(warehouse, notes):
    warehouse.replace(NOTES_TABLE, notes(old=1))
    with pytest.raises(PySparkException), warehouse.update() as txn:
        txn.replace(NOTES_TABLE, notes(new=1))
        txn.replace(OTHER_TABLE, with_task_failure(notes(new=1)))
    assert warehouse.current().table_names == ["notes"]
    assert values(warehouse.read(NOTES_TABLE), "text") == ["old"]


def test_previous_snapshot_remains_readable_after_replace(warehouse, notes):
    previous_df = warehouse.replace(NOTES_TABLE, notes(old=1))
    warehouse.replace(NOTES_TABLE, notes(new=1))
    assert values(previous_df, "text") == ["old"]
    [unused_folder] = warehouse.unused_folders()
    assert unused_folder.rpartition("/")[2] in previous_df.inputFiles()[0]


def test_timestamp_partitions_have_microsecond_precision(spark, tmp_path, notes):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"))
    midnight_plus_1us = 1 + 1 / 86_400_000_000
    warehouse.replace(
        NOTES_TABLE, notes(midnight=1, just_after=midnight_plus_1us, noon=1.5)
    )
    with warehouse.update() as txn:
        txn.clear(NOTES_TABLE, partitions=[day(midnight_plus_1us), day(9)])
    assert txn.partitions(NOTES_TABLE) == [day(1), day(1.5)]
    assert values(warehouse.read(NOTES_TABLE), "text") == ["midnight", "noon"]


def test_current_returns_latest_snapshot(warehouse):
    for version in range(1, 20):
        with warehouse.update() as txn:
            txn.notes["number"] = version
        assert warehouse.current().notes == {"number": version}


def test_commit_fails_on_concurrent_write_conflict(warehouse, notes):
    with pytest.raises(
        RuntimeError, match="Another job"
    ), warehouse.update() as stale_txn:
        stale_txn.replace(NOTES_TABLE, notes(slow=1))
        warehouse.replace(NOTES_TABLE, notes(fast=1))
    assert values(warehouse.read(NOTES_TABLE), "text") == ["fast"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cleanup_deletes_only_intermediate_files(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df.union(df)))
        return intermediate_dfs[0]

    assert (
        materialize_and_cleanup(duplicate_rows, input_df).count() == 6
        and input_df.count() == 3
    )
    assert not any(
        Location(spark, path).exists() for path in intermediate_dfs[0].inputFiles()
    )
