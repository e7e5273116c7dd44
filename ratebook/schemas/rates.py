"""Schemas for the typed rates table and the error reports written when loading price pages."""

from collections.abc import Mapping

from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table

RATE_COLUMNS = {
    "currency_code": "string",
    "tier_minimum_units": DECIMAL,
    "reservation_term": "string",
    "retail_price": DECIMAL,
    "unit_price": DECIMAL,
    "arm_region_name": "string",
    "location": "string",
    "effective_start_date": TIMESTAMP,
    "meter_id": "string",
    "meter_name": "string",
    "product_id": "string",
    "sku_id": "string",
    "product_name": "string",
    "sku_name": "string",
    "service_name": "string",
    "service_id": "string",
    "service_family": "string",
    "unit_of_measure": "string",
    "type": "string",
    "is_primary_meter_region": "boolean",
    "arm_sku_name": "string",
    "savings_plan_unit_price_3y": DECIMAL,
    "savings_plan_retail_price_3y": DECIMAL,
    "savings_plan_term_3y": "string",
    "savings_plan_unit_price_1y": DECIMAL,
    "savings_plan_retail_price_1y": DECIMAL,
    "savings_plan_term_1y": "string",
}

# Maximum length of each string column, in code points.
MAX_LENGTHS = {
    **{name: 100 for name, dtype in RATE_COLUMNS.items() if dtype == "string"},
    "currency_code": 10,
    "reservation_term": 50,
    "unit_of_measure": 50,
    "type": 50,
    "savings_plan_term_3y": 50,
    "savings_plan_term_1y": 50,
}

# Natural key: the fields of an archived price item that identify a rate across runs.
RATE_KEY = {
    "meterid": "string",
    "type": "string",
    "reservationterm": "string",
    "tierminimumunits": DECIMAL,
    "currencycode": "string",
}


def _build_rates_table(lineage_cols: Mapping[str, str]) -> Table:
    columns = {
        "id": "bigint",
        **lineage_cols,
        **RATE_COLUMNS,
        "run_timestamp": TIMESTAMP,
    }
    return Table("rates", columns, partition_by="run_timestamp")


RATES_FROM_ARCHIVE = _build_rates_table({"item_id": "bigint"})
RATES_FROM_PAGES = _build_rates_table({"page_id": "bigint", "item_index": "int"})

UNREADABLE_PAGES = Table(
    "unreadable_pages",
    {
        "page_id": "bigint",
        "crawl_id": "bigint",
        "page_url": "string",
        "landed_at": TIMESTAMP,
        "reason": "string",
        "run_timestamp": TIMESTAMP,
    },
    partition_by="run_timestamp",
)
MISSING_PAGES = Table(
    "missing_pages",
    {
        "crawl_id": "bigint",
        "missing_url": "string",
        "is_start": "boolean",
        "failed_fetches": "bigint",
    },
)
