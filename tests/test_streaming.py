"""Streams give what their SQL statement gives, across batches, restarts and crashes."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ratebook.schemas.inputs import PRICE_ITEMS, PRICE_PAGES, SKU_EXPORTS
from ratebook.schemas.matrix import HISTORY
from ratebook.sinks.warehouse import Edition
from ratebook.streaming import feed, ingest, prices
from ratebook.streaming.runner import Pace
from tests.builders import (
    INPUT_TABLES,
    day,
    export,
    history_row,
    page,
    price_item,
    sku_record,
)
from tests.support import assert_matches_statement, values

STREAMS = {
    ingest.stream_rates_ingest: "price_pages",
    ingest.stream_catalog_ingest: "sku_exports",
    ingest.stream_price_history: "deliveries",
    feed.stream_rate_versions: "price_items",
    feed.stream_feed_progress: "price_items",
    prices.stream_latest_prices: "vm_pricing_history",
    prices.stream_price_alerts: "vm_pricing_history",
}


@contextmanager
def crash(after_publishing):
    publish = Edition.publish

    def crashing(edition):
        if after_publishing:
            publish(edition)
        raise OSError("made to crash")

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(Edition, "publish", crashing)
        with pytest.raises(StreamingQueryException, match="made to crash"):
            yield


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_rows_count_once_in_any_order_despite_crashes(
    spark, stock_dir, data, output_dir, stream
):
    def land(name, part=0, parts=1):
        rows = pq.read_table(f"{stock_dir}/{name}.parquet")
        file = Path(data.path, f"{name}.parquet", f"{part}.parquet")
        pq.write_table(rows.take(list(range(part, len(rows), parts))), file)

    for table in INPUT_TABLES:
        land(table.name, 0, 3 if table.name == STREAMS[stream] else 1)
    stream(spark, data.path, output_dir)

    land(STREAMS[stream], 1, 3)
    for after_publishing in (False, True):
        with crash(after_publishing):
            stream(spark, data.path, output_dir)

    land(STREAMS[stream], 2, 3)
    assert_matches_statement(
        stream(spark, data.path, output_dir), stream.__name__, stock_dir
    )


def test_alerts_of_orderly_snapshots_are_only_appended(spark, data, output_dir):
    def alerts_after(*spot_prices):
        for number, price in spot_prices:
            data.add(HISTORY, [history_row(day(number), linux_spot_cost=price)])
        return prices.stream_price_alerts(
            spark, data.path, output_dir, Pace(files_per_batch=1)
        )

    first = alerts_after((1, 200), (2, 190), (3, 0))
    second = alerts_after((4, 181), (5, 173), (6, 100))
    assert values(second, "spot_price", "previous_low") == [(100, 173), (190, 200)]
    assert set(first.inputFiles()) <= set(second.inputFiles())


def test_a_version_is_appended_only_when_first_seen(spark, data, output_dir):
    for number, price in enumerate([1, 2, 1, 1, 3], start=1):
        data.add(PRICE_ITEMS, [price_item(price, run_ts=day(number))] * 2)
    versions = feed.stream_rate_versions(
        spark, data.path, output_dir, Pace(files_per_batch=1)
    )
    assert values(versions, "unitprice") == [1, 2, 3]


def test_a_second_subscription_loads_its_own_records(spark, data, output_dir):
    data.add(
        SKU_EXPORTS, [export([sku_record(name)], subscriptionid=name) for name in "ab"]
    )
    for name in "aba":
        assert values(
            ingest.stream_catalog_ingest(spark, data.path, output_dir, name), "name"
        ) == [name]


def test_runs_of_the_rates_stream_stay_apart(spark, data, warehouse, output_dir):
    for number in (22, 23):
        for _ in range(2):
            data.add(PRICE_PAGES, [page([price_item(number)])])
        own = ingest.stream_rates_ingest(
            spark, data.path, output_dir, day(number), Pace(None, 1)
        )
        assert values(own, "unit_price") == [number] * 2
    rates = warehouse.read("rates")
    assert (
        values(rates, "run_timestamp", "unit_price")
        == [(day(22), 22)] * 2 + [(day(23), 23)] * 2
    )
    assert len(set(values(rates, "id"))) == 4


def test_a_stream_without_its_input_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_pages"):
        ingest.stream_rates_ingest(spark, str(tmp_path))
