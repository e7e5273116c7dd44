"""Write streaming queries to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.schemas.table import Table
from ratebook.sinks.warehouse import Edition, Warehouse
from ratebook.sources.inputs import stream_input

BatchHandler = Callable[[Edition, DataFrame], None]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query keeps polling for files. Without one, it
    processes the available files and stops, which suits scheduled jobs.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: BatchHandler,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Apply each micro-batch to the warehouse as one atomic commit.

    Spark replays an interrupted micro-batch from its checkpoint, stored in the warehouse. The batch
    ID is committed with the data, so replays of committed batches are detected and skipped.
    """
    last_batch_key = f"last_batch_of_{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        edition = warehouse.current()
        if batch_id <= edition.notes.get(last_batch_key, -1):
            # Spark only commits streaming state when the micro-batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(edition, batch_df)
        edition.notes[last_batch_key] = batch_id
        edition.publish()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.root / "_streams" / stream_name))
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_table(
    data_dir: str,
    table: Table,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: BatchHandler,
    pace: Pace,
) -> None:
    """Run :func:`publish_batches` on an input table or a table in an upstream warehouse.

    Warehouse folders also contain uncommitted writes, so for a warehouse the query streams commit
    files and reads the rows those editions added. Overwritten or compacted rows are redelivered,
    so ``apply_batch`` must be idempotent.
    """
    spark = warehouse.spark
    upstream = Warehouse(spark, data_dir)
    if table.name not in upstream.current().table_names:
        stream_df = stream_input(spark, data_dir, table, pace.files_per_batch)
        publish_batches(stream_df, warehouse, stream_name, apply_batch, pace)
        return
    if str(upstream.root) == str(warehouse.root):
        raise ValueError("A stream cannot publish to the warehouse that it follows")

    def apply_changes(edition: Edition, editions_df: DataFrame) -> None:
        first, last = editions_df.agg(F.min("number"), F.max("number")).first()
        apply_batch(
            edition,
            upstream.edition(last).read(table, since=upstream.edition(first - 1)),
        )

    reader = spark.readStream.schema("number bigint").option("multiLine", True)
    editions_df = reader.json(str(upstream.editions_folder))
    publish_batches(editions_df, warehouse, stream_name, apply_changes, pace)
