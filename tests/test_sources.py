"""Tests for the supported input table formats. All URLs are fictitious."""

import os
from datetime import UTC, datetime
from urllib.parse import quote

import pytest
from ratebook.schemas.inputs import PRICE_PAGES, SKU_EXPORTS
from ratebook.sources.inputs import read_input
from ratebook.streaming.ingest import stream_rates_ingest
from tests.builders import export, page, price_item, sku_record
from tests.support import values

START_URL = "https://prices.example/feed?filter=a+b c%20d"
# This UTC time falls in the ambiguous DST hour in New York, the test session's time zone.
LANDED_AT = datetime(2025, 11, 2, 6, 30)


@pytest.fixture
def land(tmp_path):
    def write_document(relative_path, text):
        file = tmp_path / "documents" / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (LANDED_AT.replace(tzinfo=UTC).timestamp(),) * 2)

    return write_document


@pytest.fixture
def documents(tmp_path, land):
    first_page = page([price_item(2)], link="second")["body"].replace(", ", ",\n")
    land("sku_exports.json/team a+b/vms.json", export([sku_record()])["body"])
    land(f"price_pages.json/7/{quote(START_URL, safe='')}.json", first_page)
    land("price_crawls.jsonl", f'{{"crawl_id": 7, "start_url": "{START_URL}"}}')
    return str(tmp_path / "documents")


def test_document_metadata_is_derived_from_path_and_mtime(spark, documents):
    exports_df, pages_df = (
        read_input(spark, documents, table) for table in (SKU_EXPORTS, PRICE_PAGES)
    )
    assert dict(exports_df.dtypes) == SKU_EXPORTS.columns
    assert values(exports_df, "subscriptionid") == ["team a+b"]
    assert values(pages_df, "crawl_id", "page_url", "landed_at") == [
        (7, START_URL, LANDED_AT)
    ]


def test_stream_ingests_documents_incrementally(spark, documents, land, output_dir):
    stream_rates_ingest(spark, documents, output_dir)
    land("price_pages.json/8/second.json", page([price_item(3)])["body"])
    rates_df = stream_rates_ingest(spark, documents, output_dir)
    assert values(rates_df, "unit_price") == [2, 3]
    assert len(set(values(rates_df, "page_id"))) == 2


def test_table_in_multiple_formats_is_rejected(spark, documents, land):
    land("price_pages.jsonl", "")
    with pytest.raises(ValueError, match="more than one form"):
        read_input(spark, documents, PRICE_PAGES)
