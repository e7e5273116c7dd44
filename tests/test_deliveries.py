"""Tests for tables updated from completed deliveries: history, current rates and the ledger."""

from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from ratebook.plans.current_rates import (
    CURRENT_RATES,
    RATE_LEDGER,
    upsert_delivery,
    overwrite_current_rates,
)
from ratebook.schemas.inputs import DELIVERIES, PRICE_ITEMS, SKU_RECORDS
from tests.builders import day, make_df, history_row, manifest, price_item, sku_record
from tests.support import with_task_failure, values


@pytest.fixture
def items(spark):
    prices = [
        ("lasting", 17, 3),
        ("lasting", 18, 4),
        ("lasting", 19, None),
        ("ended", 17, 1),
    ]
    prices += [("ended", 18, 2), ("ended", 18, 1)]
    rows = [
        price_item(price, meterid=meter, run_ts=day(run))
        for meter, run, price in prices
    ]
    return make_df(spark, PRICE_ITEMS, rows)


def test_current_rates_are_unchanged_by_failed_writes_and_stale_replays(
    warehouse, items
):
    overwrite_current_rates(warehouse, items, day(18))
    with pytest.raises(PySparkException):
        overwrite_current_rates(warehouse, with_task_failure(items), day(19))
    overwrite_current_rates(warehouse, items, day(17))
    assert values(warehouse.read(CURRENT_RATES), "unit_price") == [1, 2, 4]

    overwrite_current_rates(warehouse, items, day(19))
    assert values(warehouse.read(CURRENT_RATES), "meter_id") == ["lasting"]
    overwrite_current_rates(warehouse, items, day(20))
    assert warehouse.read(CURRENT_RATES).isEmpty()


@pytest.mark.parametrize("runs", list(permutations([17, 18, 19])), ids=str)
def test_ledger_upserts_are_idempotent_and_order_independent(warehouse, items, runs):
    for run in (*runs, runs[0]):
        upsert_delivery(warehouse, items, day(run))
    columns = (
        "meterid",
        "unitprice",
        "first_run",
        "last_run",
        "run_count",
        "is_active",
    )
    assert values(warehouse.read(RATE_LEDGER), *columns) == [
        ("ended", 2, day(17), day(18), 2, False),
        ("lasting", None, day(17), day(19), 3, True),
    ]


def test_failed_upsert_can_be_retried(warehouse, items):
    upsert_delivery(warehouse, items, day(17))
    with pytest.raises(PySparkException):
        upsert_delivery(warehouse, with_task_failure(items), day(18))
    assert values(warehouse.read(RATE_LEDGER), "run_count") == [1, 1]
    upsert_delivery(warehouse, items, day(18))
    assert values(warehouse.read(RATE_LEDGER), "run_count") == [2, 2]
