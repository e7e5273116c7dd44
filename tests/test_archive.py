"""Tests for archiving landed runs and reading the archive from the warehouse."""

from ratebook.plans.archive import archive_run
from ratebook.plans.backfill import vm_price_matrix
from ratebook.reports.rates.versions import rate_changes
from ratebook.schemas.inputs import (
    ITEM_FIELDS,
    PRICE_CRAWLS,
    PRICE_ITEMS,
    PRICE_PAGES,
    SKU_EXPORTS,
)
from ratebook.streaming.ingest import stream_price_history
from tests.builders import (
    crawl,
    day,
    export,
    make_df,
    page,
    plans,
    price_item,
    sku_record,
)
from tests.support import assert_same_rows, values


def test_archive_round_trips_valid_items_and_rejects_invalid(
    spark, data, warehouse, output_dir
):
    items = [
        price_item("0.0000000001", metername="é" * 200, isprimarymeterregion=False),
        price_item(
            None,
            effectivestartdate="pending",
            savingsplan=[None, *plans(("1 Year", 2))],
        ),
        price_item(-1, savingsplan=[]),
    ]
    data.add(PRICE_PAGES, [page([*items, price_item("on request")])])
    archive_run(spark, data.path, output_dir)

    expected = make_df(spark, PRICE_ITEMS, items).select(*ITEM_FIELDS)
    assert_same_rows(
        warehouse.read(PRICE_ITEMS).select(*ITEM_FIELDS).collect(), expected.collect()
    )
    [rejected] = warehouse.read("price_items_rejects").collect()
    assert (
        rejected.faults == "unit_price: unreadable; "
        and "on request" in rejected.source_json
    )


def test_malformed_export_is_reported_and_blocks_manifest(
    spark, data, warehouse, output_dir
):
    data.add(SKU_EXPORTS, [export([sku_record()]), export('[{"name": "cut o')])
    data.add(PRICE_PAGES, [page([price_item()]), page("<html>", "stray")])
    archive_run(spark, data.path, output_dir)
    assert warehouse.read("deliveries").isEmpty()
    for error_table in ("unreadable_exports", "unreadable_pages"):
        assert values(warehouse.read(error_table), "reason") == ["malformed"]


def test_manifest_is_published_once_all_pages_have_landed(
    spark, data, warehouse, output_dir
):
    data.add(SKU_EXPORTS, [export([sku_record()])])
    data.add(PRICE_CRAWLS, [crawl()])
    data.add(PRICE_PAGES, [page([price_item(2)])])
    archive_run(spark, data.path, output_dir, day(22))

    data.add(SKU_EXPORTS, [export([sku_record()])])
    data.add(PRICE_PAGES, [page([price_item(3)], link="second")])
    archive_run(spark, data.path, output_dir, day(23))
    assert values(warehouse.read("deliveries"), "run_ts") == [day(22)]

    data.add(PRICE_PAGES, [page([], "second", landed_at=day(24))])
    archive_run(spark, data.path, output_dir, day(23))
    assert values(warehouse.read("deliveries"), "completed_at") == [day(22), day(24)]
    assert len(set(values(warehouse.read(PRICE_ITEMS), "item_id"))) == 2

    assert values(rate_changes(spark, output_dir), "old_price", "new_price") == [(2, 3)]
    for job in (vm_price_matrix, stream_price_history):
        assert values(job(spark, output_dir), "linux_on_demand_cost") == [2, 3]
