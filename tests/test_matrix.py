"""Tests for the price matrix, using hand-computed results and invariance checks."""

from random import Random
from ratebook.reports.rates.matrix_checks import (
    effective_price_matrix,
    price_provenance,
)
from ratebook.schemas.inputs import PRICE_ITEMS, PRICE_PAGES, SKU_EXPORTS, SKU_RECORDS
from tests.builders import (
    capabilities,
    day,
    decimal,
    export,
    page,
    plans,
    price_item,
    sku_record,
)
from tests.support import values

WINDOWS = {"productname": "D Series Windows"}
ONE_YEAR = {"type": "Reservation", "reservationterm": "1 Year"}
THREE_YEARS = {"type": "Reservation", "reservationterm": "3 Years"}

RECORDS = [
    sku_record("A"),
    sku_record("A"),
    sku_record("B", capabilities=capabilities(MemoryGB=220, vCPUs=24, GPUs=1)),
    sku_record("C", "west", capabilities=capabilities(MemoryGB=0.75, vCPUs=1)),
    sku_record("D", "West"),
    sku_record("unpriced"),
]
ITEMS = [
    price_item("0.10", savingsplan=plans(("3 Years", "0.05"), ("1 Year", "0.07"))),
    price_item("0.09", productname="D Series Basic", skuname="D2"),
    price_item("0.02", skuname="D2 v3 Spot"),
    price_item("0.50", skuname="D2 v3 Low Priority"),
    price_item("525.6", **ONE_YEAR),
    price_item("1000", **THREE_YEARS),
    price_item(
        "0.19", savingsplan=plans(("3 Years", "0.14"), ("1 Year", "0.16")), **WINDOWS
    ),
    price_item("0.04", skuname="D2 Spot", **WINDOWS),
    price_item("1051.2", **ONE_YEAR, **WINDOWS),
    price_item("2628", **THREE_YEARS, **WINDOWS),
    price_item("99", currencycode="far too long"),
    price_item(
        "3.67",
        "B",
        skuname="N24 G1 v4",
        savingsplan=plans(("1 Year", 3), ("3 Years", 2)),
    ),
    price_item("0.01", "C", "west", type="DevTestConsumption"),
    price_item("0.03", "D", "west"),
]


def expected_matrix(run_ts):
    linux = ["0.10", "0.07", "0.05", "0.06", "0.0380517504", "0.02"]
    windows = ["0.19", "0.16", "0.14", "0.12", "0.10", "0.04"]
    return [
        ("A", "east", 8, 2, None, *map(decimal, linux + windows), run_ts),
        # A three-token SKU name is classified as spot; savings plans in reverse order are ignored.
        ("B", "east", 220, 24, 1, *[None] * 5, decimal("3.67"), *[None] * 6, run_ts),
        # A rate that maps to no price column still produces a row.
        ("C", "west", decimal("0.75"), 1, None, *[None] * 12, run_ts),
    ]


def test_provenance_uses_max_price_and_effective_matrix_uses_current_price(spark, data):
    eur_item = price_item(9, currencycode="EUR")
    current_item = price_item(
        2, effectivestartdate="2025-02-17", savingsplan=plans(("1 Year", 1))
    )
    future_item = price_item(5, effectivestartdate="2025-02-18")
    data.add(SKU_RECORDS, [sku_record()])
    data.add(PRICE_ITEMS, [price_item(3), eur_item, current_item, future_item])

    provenance_df = price_provenance(spark, data.path)
    assert values(provenance_df, "price", "item_id", "item_count") == [
        (9, eur_item["item_id"], 4)
    ]
    effective_df = effective_price_matrix(spark, data.path)
    assert values(
        effective_df, "linux_on_demand_cost", "linux_savings_price_1_year"
    ) == [(2, 1)]
