"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from ratebook.operators.catalog import normalize_records, filter_resource_records
from ratebook.operators.faults import accepted
from ratebook.operators.joins import lookup_table
from ratebook.operators.runs import filter_by_runs
from ratebook.reports.feed.pages import page_chain_check
from ratebook.reports.history.presence import offer_lifecycle
from ratebook.reports.market.sizes import unit_cost_ranking
from ratebook.reports.rates.classification import price_conflicts
from ratebook.reports.rates.price_list import service_price_rollup
from ratebook.reports.rates.versions import rate_changes
from ratebook.schemas.catalog import VIRTUAL_MACHINES
from ratebook.schemas.inputs import PRICE_ITEMS, PRICE_PAGES, SKU_RECORDS
from ratebook.schemas.matrix import HISTORY
from ratebook.session import SPARK_CONF
from ratebook.sources.inputs import read_input
from tests.builders import day, make_df, history_row, price_item


@pytest.fixture(autouse=True)
def default_settings(spark):
    """Unset the library's Spark config, since the plans must also hold in a caller's session."""
    original_conf = {
        key: spark.conf.get(key) for key in SPARK_CONF if spark.conf.isModifiable(key)
    }
    for key in original_conf:
        spark.conf.unset(key)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    yield explain
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def parse_plan_operators(plan_text):
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_vm_load_parses_once_and_pushes_down_filters(spark, stock_dir, plan):
    records_df = filter_resource_records(
        read_input(spark, stock_dir, SKU_RECORDS), VIRTUAL_MACHINES, "sub-a"
    )
    plan_text = plan(accepted(normalize_records(records_df, VIRTUAL_MACHINES)))
    assert (
        "Exchange" not in parse_plan_operators(plan_text) and "Python" not in plan_text
    )
    assert plan_text.count("ArrayType(StructType(StructField(name,") == 1
    assert (
        "EqualTo(resourcetype,virtualMachines), EqualTo(subscriptionid,sub-a)"
        in plan_text
    )


def test_rollup_aggregates_before_single_expand(spark, stock_dir, plan):
    operators = parse_plan_operators(plan(service_price_rollup(spark, stock_dir)))
    assert (
        operators.count("Expand") == 1
        and "Exchange" in operators[: operators.index("Expand")]
    )


def test_rollup_expand_input_excludes_id_columns(spark, data, plan):
    data.add(PRICE_ITEMS, [price_item()])
    plan_text = plan(service_price_rollup(spark, data.path))
    [expand_input] = re.findall(
        r"^\(\d+\) Expand.*\nInput (.*)", plan_text, re.MULTILINE
    )
    assert not {"id", "meterid", "productid"} & set(re.findall(r"(\w+)#", expand_input))


def test_top_five_limit_is_applied_before_shuffle(spark, stock_dir, plan):
    operators = " ".join(
        parse_plan_operators(plan(unit_cost_ranking(spark, stock_dir)))
    )
    assert "WindowGroupLimit Exchange" in operators


def test_reports_prune_unused_columns(spark, stock_dir, plan):
    [schema] = re.findall("ReadSchema: (.*)", plan(price_conflicts(spark, stock_dir)))
    assert (
        "unitprice" in schema
        and "meterid" not in schema
        and "savingsplan" not in schema
    )


def test_run_filter_prunes_partitions(spark, warehouse, plan):
    history_df = warehouse.replace(
        HISTORY, make_df(spark, HISTORY, map(history_row, map(day, (1, 2))))
    )
    plan_text = plan(filter_by_runs(history_df, [day(2)], "run_timestamp"))
    assert re.search(r"PartitionFilters: .*2025-02-02", plan_text)


@pytest.mark.parametrize(
    "limit, join", [(80, "BroadcastHashJoin"), (79, "SortMergeJoin")]
)
def test_only_small_lookups_are_broadcast(
    spark, plan, no_automatic_broadcast, limit, join
):
    joined_df = spark.range(100).join(lookup_table(spark.range(10), limit), "id")
    assert join in parse_plan_operators(plan(joined_df))


@pytest.mark.parametrize(
    "job", [rate_changes, offer_lifecycle], ids=lambda job: job.__name__
)
def test_joins_on_run_are_broadcast(
    spark, stock_dir, plan, no_automatic_broadcast, job
):
    joins = {
        op
        for op in parse_plan_operators(plan(job(spark, stock_dir)))
        if op.endswith("Join")
    }
    assert joins == {"BroadcastHashJoin"}
