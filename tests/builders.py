"""Builders for small test input tables. All names, URLs and prices are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratebook.schemas import inputs
from ratebook.schemas.matrix import HISTORY
from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table

INPUT_TABLES = (
    inputs.SKU_EXPORTS,
    inputs.PRICE_CRAWLS,
    inputs.PRICE_PAGES,
    inputs.SKU_RECORDS,
    inputs.PRICE_ITEMS,
    inputs.DELIVERIES,
    HISTORY,
)

_PRICE = pa.decimal128(24, 10)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    DECIMAL: _PRICE,
    TIMESTAMP: pa.timestamp("us"),
    inputs.ITEM_FIELDS["savingsplan"]: pa.list_(
        pa.struct({"unitprice": _PRICE, "retailprice": _PRICE, "term": pa.string()})
    ),
}
_id_counter = count(1)


def day(number: float) -> datetime:
    """Return midnight on the given day of February 2025; a fractional part sets the time of day."""
    return datetime(2025, 1, 31) + timedelta(days=number)


def decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    decimal_cols = {name for name, dtype in table.columns.items() if dtype == DECIMAL}
    typed_rows = [
        {n: decimal(v) if n in decimal_cols else v for n, v in row.items()}
        for row in rows
    ]
    assert all(row.keys() <= table.columns.keys() for row in typed_rows)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


class DataFolder:
    """A folder containing all input tables. Each :meth:`add` call writes a new Parquet file."""

    def __init__(self, root: Path):
        self._root = root
        self.path = str(root)
        for table in INPUT_TABLES:
            (root / f"{table.name}.parquet").mkdir(parents=True)

    def add(self, table: Table, rows: Iterable[Mapping]) -> Path:
        number = next(_id_counter)
        file = self._root / f"{table.name}.parquet" / f"{number:09d}.parquet"
        pq.write_table(make_arrow_table(table, rows), file)
        os.utime(file, (day(1).timestamp() + number,) * 2)
        return file


def capabilities(*pairs: tuple[str, object], **values: object) -> str:
    """Serialize a capability list to JSON. Use ``pairs`` for duplicate names."""
    entries = [*values.items(), *pairs]
    return json.dumps([{"name": name, "value": str(value)} for name, value in entries])


def sku_record(
    name: str | None = "A", location: str = "east", **changes: object
) -> dict:
    """Build an archived VM record with 2 vCPUs and 8 GB of memory."""
    return {
        "record_id": next(_id_counter),
        "run_ts": day(17),
        "landed_at": day(17),
        "subscriptionid": "sub-a",
        "resourcetype": "virtualMachines",
        "name": name,
        "locations": json.dumps([location]),
        "capabilities": capabilities(vCPUs=2, MemoryGB=8),
        **changes,
    }


def plans(*terms: tuple[str, object]) -> list[dict]:
    return [{"term": term, "unitprice": decimal(price)} for term, price in terms]


def price_item(
    price: object = "0.1",
    name: str | None = "A",
    region: str | None = "east",
    **changes: object,
) -> dict:
    """Build an archived Linux on-demand price item."""
    return {
        "item_id": next(_id_counter),
        "run_ts": day(17),
        "landed_at": day(17),
        "currencycode": "USD",
        "tierminimumunits": 0,
        "unitprice": price,
        "armskuname": name,
        "armregionname": region,
        "effectivestartdate": "2024-03-01T00:00:00Z",
        "meterid": f"meter-{name}-{region}",
        "productname": "D Series",
        "skuname": "D2 v3",
        "servicename": "Virtual Machines",
        "type": "Consumption",
        **changes,
    }


def manifest(run: datetime, completed_at: datetime | None = None) -> dict:
    end_time = completed_at or run + timedelta(hours=2)
    return {
        "run_ts": run,
        "completed_at": end_time,
        "sku_path": "catalog",
        "price_path": "prices",
    }


def history_row(
    run: datetime,
    name: str = "A",
    location: str = "east",
    price: object = 1,
    **changes: object,
) -> dict:
    return {
        "run_timestamp": run,
        "name": name,
        "location": location,
        "vcpus": 2,
        "instance_memory": 8,
        "linux_on_demand_cost": price,
        **changes,
    }


def export(records: Iterable[Mapping] | str | None, **changes: object) -> dict:
    """Build a ``sku_exports`` row from archived records or a raw body string."""
    body = records
    if not isinstance(records, str | None):
        body = json.dumps(
            [{k: r.get(k.lower()) for k in inputs.RECORD_KEYS} for r in records]
        )
    metadata = {
        "export_id": next(_id_counter),
        "subscriptionid": "sub-a",
        "landed_at": day(22),
    }
    return {**metadata, "body": body, **changes}


def page(
    items: Iterable[Mapping] | str | None = (),
    url: str = "start",
    link: object = None,
    **changes: object,
) -> dict:
    """Build a ``price_pages`` row from archived items or a raw body string."""

    def with_api_keys(fields: Mapping, keys: Iterable[str]) -> dict:
        return {key: fields.get(key.lower()) for key in keys}

    def to_api_item(item: Mapping) -> dict:
        savings_plans = item.get("savingsplan")
        savings_plans = savings_plans and [
            plan and with_api_keys(plan, inputs.PLAN_KEYS) for plan in savings_plans
        ]
        return {**with_api_keys(item, inputs.ITEM_KEYS), "savingsPlan": savings_plans}

    body = items
    if not isinstance(items, str | None):
        body = json.dumps(
            {"Items": list(map(to_api_item, items)), "NextPageLink": link}, default=str
        )
    metadata = {
        "page_id": next(_id_counter),
        "crawl_id": 1,
        "page_url": url,
        "landed_at": day(22),
    }
    return {**metadata, "body": body, **changes}


def crawl(crawl_id: int = 1, start_url: str = "start") -> dict:
    return {"crawl_id": crawl_id, "start_url": start_url, "started_at": day(22)}
