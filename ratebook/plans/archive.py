"""Ingest a landed run into the archive, the source for backfills and most reports."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, transform, when

from ratebook.defaults import RUN_TIME
from ratebook.functions.values import parse_value, time_literal
from ratebook.operators.faults import fault_sql, concat_faults
from ratebook.operators.page_links import missing_pages
from ratebook.operators.projection import record
from ratebook.operators.rates import field_sql
from ratebook.operators.runs import filter_by_runs
from ratebook.operators.sizing import spread
from ratebook.plans.concurrency import run_together
from ratebook.plans.landed import report_documents
from ratebook.schemas import inputs
from ratebook.schemas.catalog import UNREADABLE_EXPORTS
from ratebook.schemas.rates import RATE_COLUMNS, UNREADABLE_PAGES
from ratebook.schemas.table import DECIMAL
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.exports import read_exports
from ratebook.sources.landing import LandedRun
from ratebook.sources.pages import page_entries, unreadable_pages

RECORDS, ITEMS, MANIFESTS = (
    replace(table, partition_by="run_ts")
    for table in (inputs.SKU_RECORDS, inputs.PRICE_ITEMS, inputs.DELIVERIES)
)


def cast_items(entries: DataFrame) -> DataFrame:
    """Cast raw page items to the archive schema, adding ``faults`` and ``source`` columns.

    The archive could only store an unparseable number or boolean as null, which later loads would
    treat as missing. An item is therefore flagged if a load would reject it for such a value.
    """

    def cast_savings_plan(plan: Column) -> Column:
        fields = {
            name: parse_value(plan[name], dtype)
            for name, dtype in inputs.PLAN_FIELDS.items()
        }
        return when(plan.isNotNull(), record(**fields))

    def build_cast_check(name: str) -> str:
        raw = field_sql(name, "source.")
        parsed = field_sql(name)
        return fault_sql(name, unreadable=f"{raw} IS NOT NULL AND {parsed} IS NULL")

    scalars = {
        key.lower(): dtype
        for key, dtype in inputs.ITEM_KEYS.items()
        if dtype != "string"
    }
    casts = {name: parse_value(col(name), dtype) for name, dtype in scalars.items()}
    source = struct("page_id", "item_index", *inputs.ITEM_FIELDS)
    faults = [
        build_cast_check(name)
        for name, dtype in RATE_COLUMNS.items()
        if dtype in (DECIMAL, "boolean")
    ]
    return entries.withColumns(
        {
            **casts,
            "savingsplan": transform("savingsplan", cast_savings_plan),
            "source": source,
        }
    ).withColumn("faults", concat_faults(faults))


def archive_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Archive a landed run's uncleaned records and items, and return its row count per table.

    Items that cannot be stored losslessly are quarantined, and unreadable documents are reported.
    A manifest is written only if every export is readable and no page is missing. Archiving the
    run again, for example after fixing those problems, overwrites its rows.
    """
    path_cols = dict.fromkeys(("sku_path", "price_path"), lit(data_dir))

    def with_run_metadata(df: DataFrame) -> DataFrame:
        return df.withColumns({"run_ts": time_literal(run_time), **path_cols})

    def archive_catalog() -> bool:
        records, unreadable_df = read_exports(run.exports)
        edition.append(RECORDS, with_run_metadata(records), new_id="record_id")
        report_documents(edition, UNREADABLE_EXPORTS, unreadable_df, run_time)
        return unreadable_df.isEmpty() and not run.exports.isEmpty()

    def archive_prices() -> bool:
        items = cast_items(page_entries(spread(run.pages, "page_id"), "landed_at"))
        summaries = edition.load(
            ITEMS, with_run_metadata(items), new_id="item_id", aside="summary"
        )
        report_documents(
            edition, UNREADABLE_PAGES, unreadable_pages(summaries), run_time
        )
        return (
            missing_pages(summaries, run.crawls).isEmpty() and not summaries.isEmpty()
        )

    with Warehouse(spark, output_dir).update() as edition:
        run = LandedRun.find(edition, data_dir, run_time)
        error_tables = ITEMS.rejects, UNREADABLE_EXPORTS, UNREADABLE_PAGES
        edition.clear(RECORDS, ITEMS, MANIFESTS, *error_tables, partitions=[run_time])
        run.claim(edition)
        if all(run_together(spark, archive_catalog, archive_prices)):
            landing_times = run.exports.select("landed_at").union(
                run.pages.select("landed_at")
            )
            edition.append(
                MANIFESTS,
                with_run_metadata(
                    landing_times.agg(F.max("landed_at").alias("completed_at"))
                ),
            )

    record_count, item_count, manifest_count = (
        filter_by_runs(edition.read(table), [run_time]).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in (RECORDS, ITEMS, MANIFESTS)
    )
    return record_count.union(item_count).union(manifest_count)
