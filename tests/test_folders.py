"""Tests for writing partitioned output without buffering rows in memory."""

from glob import glob
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, expr, struct, udf
from ratebook.schemas.table import TIMESTAMP, Table
from ratebook.sinks.folders import write_partitioned
from ratebook.sinks.scratch import materialize
from tests.support import with_task_failure, values

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def mixed(spark, n_rows, n_folders):
    return spark.range(n_rows, numPartitions=1).selectExpr(
        "id", f"id % {n_folders} AS folder"
    )


def test_load_opens_all_output_files_before_reading_last_row(
    spark, warehouse, output_dir
):
    table = Table(
        "probes", {"id": "bigint", "begun": "int", "run": TIMESTAMP}, partition_by="run"
    )
    n_rows = 10_000

    @udf("string")
    def count_output_files(row_id):
        files = (
            glob(f"{output_dir}/**/*.parquet", recursive=True)
            if row_id == n_rows - 1
            else []
        )
        # Pad the result to fill the buffers, so the Python worker cannot run far ahead of the task.
        return str(len(files)).zfill(5_000)

    df = spark.range(n_rows, numPartitions=1).select(
        count_output_files("id").alias("begun"),
        expr("make_timestamp_ntz(2025, 2, 1 + INT(id % 3), 0, 0, 0) AS run"),
        expr("IF(id = 5, 'begun: unreadable; ', '') AS faults"),
        struct("id").alias("source"),
    )
    with warehouse.update() as txn:
        txn.load(table, df)
    assert values(txn.read(table).filter("begun > 0"), "begun") == [4]
    assert (txn.read(table).count(), txn.read(table.rejects).count()) == (n_rows - 1, 1)


def test_session_config_is_restored_even_if_write_fails(spark):
    with pytest.raises(PySparkException):
        materialize(with_task_failure(mixed(spark, 5, 2)), "folder")
    assert spark.conf.get(MAX_WRITERS_CONF_KEY, None) is None

    spark.conf.set(MAX_WRITERS_CONF_KEY, 3)
    try:
        assert materialize(mixed(spark, 5, 2), "folder").count() == 5
        assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "3"
    finally:
        spark.conf.unset(MAX_WRITERS_CONF_KEY)


def test_sorted_write_preserves_row_order_in_each_partition(spark, output_dir):
    df = mixed(spark, 200, 20).sortWithinPartitions("folder", desc("id"))
    write_partitioned(df, output_dir, ["folder"], is_sorted=True)
    for partition in range(20):
        [file] = Path(output_dir).glob(f"folder={partition}/*.parquet")
        assert (
            pq.ParquetFile(file).read()["id"].to_pylist()
            == [*range(partition, 200, 20)][::-1]
        )
