"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ratebook.reports.rates import sketches
from ratebook.schemas.inputs import PRICE_ITEMS
from tests.builders import day, price_item
from tests.support import connect, values


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, any_dir):
    reference_sql = """
        SELECT (run_ts, servicename, unitofmeasure), list(unitprice ORDER BY unitprice)
        FROM price_items
        WHERE type = 'Consumption' AND currencycode = 'USD' AND unitprice IS NOT NULL
        GROUP BY 1"""
    groups = dict(connect(any_dir).sql(reference_sql).fetchall())
    rows = sketches.approx_price_quantiles(spark, any_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        prices = groups[row[:3]]
        assert row.item_count == len(prices)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            tolerance = 0.01 * len(prices) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(prices) <= max_rank + tolerance
            )


def test_distinct_meter_counts_are_within_tolerance(spark, any_dir):
    reference_sql = """
        SELECT (armregionname, run_ts), list(meterid) FROM price_items
        WHERE meterid IS NOT NULL AND armregionname IS NOT NULL
        GROUP BY 1"""
    meters = dict(connect(any_dir).sql(reference_sql).fetchall())
    rows = sketches.approx_distinct_meters(spark, any_dir).collect()
    assert len(rows) == len(meters)
    for region, run, item_count, run_estimate, cumulative_estimate in rows:
        seen_ids = {
            m for (r, t), ids in meters.items() if r == region and t <= run for m in ids
        }
        assert item_count == len(meters[region, run])
        assert run_estimate == pytest.approx(len(set(meters[region, run])), rel=0.03)
        assert cumulative_estimate == pytest.approx(len(seen_ids), rel=0.03)


def test_persisted_sketches_are_reused_for_earlier_runs(spark, data, output_dir):
    for run, meters in ((17, range(30_000)), (18, range(20_000, 50_000))):
        file = data.add(
            PRICE_ITEMS, [price_item(meterid=str(m), run_ts=day(run)) for m in meters]
        )
        counts_df = sketches.approx_distinct_meters(spark, data.path, output_dir)
        file.unlink()
    assert values(counts_df, "meters_so_far") == pytest.approx(
        [30_000, 50_000], rel=0.03
    )


def test_frequent_values_are_within_error_bounds(spark, any_dir):
    reference_sql = """
        SELECT (run_ts, field, text), (count(*), any_value(total))
        FROM (SELECT *, count(*) OVER (PARTITION BY run_ts) AS total FROM price_items)
        UNPIVOT (text FOR field IN (armskuname, armregionname, productname))
        WHERE text <> ''
        GROUP BY 1"""
    counts = dict(connect(any_dir).sql(reference_sql).fetchall())
    actual = {
        row[:3]: row[3:]
        for row in sketches.approx_frequent_skus(spark, any_dir).collect()
    }
    assert {
        key for key, (count, total) in counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == counts[key][1]
        assert counts[key][0] >= 0.005 * total >= abs(estimate - counts[key][0])


def test_frequent_values_are_detected_in_long_tailed_data(spark):
    sku_expr = "IF(id % 100 = 0, 'frequent', IF(id % 250 = 1, 'rare', string(id)))"
    items_df = spark.range(500_000).selectExpr(
        "1 AS run_ts",
        f"{sku_expr} AS armskuname",
        "'' AS armregionname",
        "string(NULL) AS productname",
    )
    [row] = sketches.find_frequent_values(items_df).collect()
    assert row.field_value == "frequent"
    assert row.estimated_count == pytest.approx(5_000, abs=500)
