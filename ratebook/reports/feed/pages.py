"""Status and pagination checks for landed price pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratebook.operators.page_links import missing_pages, page_order
from ratebook.operators.ranking import with_rank
from ratebook.schemas.inputs import PRICE_CRAWLS, PRICE_PAGES
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_input
from ratebook.sources.pages import page_summaries


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's status, item count and next-page link.

    ``fetch_no`` numbers the fetches of each URL within a crawl, in landing order.
    """
    summaries = materialize(page_summaries(pages))
    fetches = with_rank(
        summaries, ["crawl_id", "page_url"], ["landed_at", "page_id"], "fetch_no"
    )
    return fetches.select(
        "page_id",
        "crawl_id",
        "page_status",
        "item_count",
        "next_link",
        col("fetch_no").cast("int"),
    )


def price_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, item count and next-page link of each landed price page."""
    return audit_pages(read_input(spark, data_dir, PRICE_PAGES))


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that must be fetched again before the price feed is complete."""
    pages = page_summaries(read_input(spark, data_dir, PRICE_PAGES))
    return missing_pages(pages, read_input(spark, data_dir, PRICE_CRAWLS))


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order landed pages by pagination links, exposing broken links, cycles and orphaned pages."""
    pages = page_summaries(read_input(spark, data_dir, PRICE_PAGES))
    return page_order(pages, read_input(spark, data_dir, PRICE_CRAWLS))
