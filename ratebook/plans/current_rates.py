"""Keep a rates table current as deliveries complete, by either full refresh or upsert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from ratebook.functions.values import time_literal
from ratebook.operators.rates import normalize_items
from ratebook.operators.runs import collect_manifest_runs, filter_by_runs
from ratebook.operators.sizing import spread
from ratebook.schemas.inputs import DELIVERIES, PRICE_ITEMS
from ratebook.schemas.rates import RATE_KEY, RATES_FROM_ARCHIVE
from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.inputs import read_input

CURRENT_RATES = Table("current_rates", RATES_FROM_ARCHIVE.columns)
RATE_LEDGER = Table(
    "rate_ledger",
    {
        **RATE_KEY,
        "unitprice": DECIMAL,
        "first_run": TIMESTAMP,
        "last_run": TIMESTAMP,
        "run_count": "bigint",
        "is_active": "boolean",
    },
)


def overwrite_current_rates(
    warehouse: Warehouse, items: DataFrame, run: datetime, strict: bool = False
) -> None:
    """Overwrite the current rates with a run's items, unless it or a later run is published."""
    published_run = warehouse.current().notes.get("current_rates_run")
    if published_run and datetime.fromisoformat(published_run) >= run:
        return
    run_items = spread(filter_by_runs(items, [run]), "item_id")
    with warehouse.update() as edition:
        edition.clear(CURRENT_RATES, CURRENT_RATES.rejects)
        edition.load(CURRENT_RATES, normalize_items(run_items), strict)
        edition.notes["current_rates_run"] = run.isoformat()


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the current rates with each newer delivery, removing withdrawn prices."""
    items = read_input(spark, data_dir, PRICE_ITEMS)
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(CURRENT_RATES)
    for run in collect_manifest_runs(read_input(spark, data_dir, DELIVERIES)):
        overwrite_current_rates(warehouse, items, run, strict)
    return warehouse.read(CURRENT_RATES).drop("id")


def upsert_delivery(warehouse: Warehouse, items: DataFrame, run: datetime) -> None:
    """Idempotently upsert one run's items into the ledger. Runs may arrive out of order."""
    merged_runs = warehouse.current().notes.get("rate_ledger_runs", [])
    if run.isoformat() in merged_runs:
        return
    merged_runs = sorted([*merged_runs, run.isoformat()])
    latest_merged_run = time_literal(datetime.fromisoformat(merged_runs[-1]))

    incoming_df = (
        filter_by_runs(items, [run])
        .filter(col("meterid").isNotNull())
        .selectExpr(*RATE_KEY, "unitprice AS run_price", "run_ts")
    )
    with warehouse.update() as edition:
        edition.create(RATE_LEDGER)
        # A union plus one aggregation replaces an outer join and also deduplicates the rows.
        ledger_cols = ("unitprice", "first_run", "last_run", "run_count")
        merged_df = (
            edition.read(RATE_LEDGER)
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*RATE_KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in (*ledger_cols, "run_price", "run_ts")
                ]
            )
        )
        run_ts = col("run_ts")
        last_run = greatest("last_run", "run_ts")
        updates = {
            "unitprice": when(run_ts == last_run, col("run_price")).otherwise(
                merged_df.unitprice
            ),
            "first_run": least("first_run", run_ts),
            "last_run": last_run,
            "run_count": coalesce("run_count", lit(0)) + run_ts.isNotNull().cast("int"),
            "is_active": last_run == latest_merged_run,
        }
        edition.replace(RATE_LEDGER, merged_df.withColumns(updates))
        edition.notes["rate_ledger_runs"] = merged_runs


def rates_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into a ledger tracking when each rate appeared and whether it is active.

    The last manifest is replayed at the end to simulate a retry, which is a no-op.
    """
    items = read_input(spark, data_dir, PRICE_ITEMS)
    runs = collect_manifest_runs(read_input(spark, data_dir, DELIVERIES))
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(RATE_LEDGER)
    for run in runs + runs[-1:]:
        upsert_delivery(warehouse, items, run)
    return warehouse.read(RATE_LEDGER)
