"""Tests for the models, using brute-force reference fits and held-out data."""

import json
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from ratebook import sql
from ratebook.models.fair_prices import estimate_prices, price_estimator
from ratebook.models.rate_anomalies import score_prices
from ratebook.models.region_factors import fit_region_factors, region_price_factors
from ratebook.models.size_classes import cluster_sizes, similar_sizes, size_clusters
from ratebook.models.spot_forecast import forecast_spot_prices, spot_price_forecast
from ratebook.models.unit_rates import resource_unit_rates
from ratebook.schemas.inputs import PRICE_ITEMS, SKU_RECORDS
from ratebook.schemas.matrix import HISTORY
from ratebook.schemas.table import DECIMAL
from ratebook.sources.inputs import read_history, read_input
from tests.builders import (
    INPUT_TABLES,
    capabilities,
    day,
    make_df,
    history_row,
    price_item,
    sku_record,
)
from tests.support import assert_same_rows, connect, values


def run_statement_as_pandas(name, data_dir):
    return connect(data_dir).sql(sql.statement(name)).df()


def scale_prices(df, column, condition, factor):
    price = col(column)
    return df.withColumn(
        column, when(condition, price * factor).otherwise(price).cast(DECIMAL)
    )


def test_unit_rates_match_closed_form_ridge_solution(spark, any_dir):
    expected = {}
    for location, offers in run_statement_as_pandas("buyable_offers", any_dir).groupby(
        "location"
    ):
        x = offers[["vcpus", "instance_memory", "gpus"]].to_numpy(float)
        rates = np.linalg.solve(x.T @ x + np.eye(3), x.T @ offers["price"].to_numpy())
        expected[location] = pytest.approx([len(x), *rates], abs=1e-9)
    fitted = resource_unit_rates(spark, any_dir).collect()
    assert {location: rest for location, *rest in fitted} == expected


def test_region_factors_match_full_least_squares_fit(spark, any_dir):
    offers = run_statement_as_pandas("offers", any_dir).query("price > 0")
    regions, sizes = (
        pd.get_dummies(offers[name], dtype=float) for name in ("location", "name")
    )
    solution = np.linalg.lstsq(np.hstack([regions, sizes]), np.log(offers["price"]))[0]
    effects = solution[: regions.shape[1]]
    expected = zip(regions, regions.sum().astype(int), np.exp(effects - effects.mean()))
    assert_same_rows(region_price_factors(spark, any_dir).collect(), expected)


def test_region_factors_are_normalized_per_connected_component(spark):
    prices = [("A", "a", 1), ("A", "b", 2), ("B", "b", 50), ("B", "c", 100)]
    prices += [("C", "x", 1), ("C", "y", 9), ("D", "alone", 7), ("D", "unpriced", 0)]
    history_df = make_df(
        spark, HISTORY, [history_row(day(1), *offer) for offer in prices]
    )
    expected = {"a": 0.5, "b": 1, "c": 2, "x": 1 / 3, "y": 3, "alone": 1}
    factors = values(fit_region_factors(history_df), "location", "price_factor")
    assert dict(factors) == pytest.approx(expected)


def test_region_factors_scale_to_thousands_of_regions(spark):
    markups = {f"r{i}": 1 + i % 7 for i in range(2_001)}
    rows = [
        history_row(day(1), "A", region, markup) for region, markup in markups.items()
    ]
    rows += [
        history_row(day(1), f"B{n % 50}", f"r{n}", 3 * markups[f"r{n}"])
        for n in range(900)
    ]
    geo_mean = np.exp(np.log(list(markups.values())).mean())
    factors = values(
        fit_region_factors(make_df(spark, HISTORY, rows)), "location", "price_factor"
    )
    assert dict(factors) == pytest.approx(
        {region: m / geo_mean for region, m in markups.items()}
    )


def test_estimator_beats_median_baseline_and_reports_error(
    spark, stock_dir, warehouse, output_dir
):
    estimates = price_estimator(spark, stock_dir, output_dir).toPandas()
    assert np.isfinite(estimates["estimated_price"]).all()
    priced = estimates.dropna().astype({"price": float})
    error = (priced["estimated_price"] / priced["price"] - 1).abs().median()
    assert (
        error <= 0.3 * (priced["price"].median() / priced["price"] - 1).abs().median()
    )
    metrics = warehouse.read("price_estimator_error").first()
    assert metrics.median_relative_error == pytest.approx(error, rel=0.05)


def test_estimate_has_no_target_leakage_from_same_size(spark, stock_dir):
    history_df = read_history(spark, stock_dir)
    for name in history_df.agg(F.min("name"), F.max("name")).first():
        is_target = col("name") == name
        before, after = (
            values(estimate_prices(df).where(is_target), "location", "estimated_price")
            for df in (
                history_df,
                scale_prices(history_df, "linux_on_demand_cost", is_target, 1000),
            )
        )
        assert before == after != []


def test_estimate_requires_only_one_other_priced_size(spark):
    rows = [history_row(day(1), name, price=None) for name in "BCDEFGHIJK"] + [
        history_row(day(1))
    ]
    estimates = values(
        estimate_prices(make_df(spark, HISTORY, rows)), "name", "estimated_price"
    )
    assert dict(estimates) == pytest.approx(
        {"A": None, **dict.fromkeys("BCDEFGHIJK", 1.0)}
    )


def test_forecast_beats_naive_baseline_and_reports_error(
    spark, stock_dir, warehouse, output_dir
):
    forecasts_df = spot_price_forecast(spark, stock_dir, output_dir)
    reference_sql = f"""
        SELECT *, lag(spot_price) OVER (PARTITION BY name, location ORDER BY run_timestamp) AS last
        FROM ({sql.statement("spot_observations")})
        QUALIFY last IS NOT NULL AND run_timestamp IN (
            SELECT DISTINCT run_timestamp FROM vm_pricing_history ORDER BY 1 DESC LIMIT 7)"""
    observed = forecasts_df.drop("forecast_price").collect()
    assert_same_rows(observed, connect(stock_dir).sql(reference_sql).fetchall())

    actual, previous, forecast = np.log(
        forecasts_df.toPandas().iloc[:, 3:].to_numpy(float)
    ).T
    errors = [np.mean((predicted - actual) ** 2) for predicted in (forecast, previous)]
    assert errors[0] <= 0.9 * errors[1]
    assert list(warehouse.read("spot_forecast_error").first())[1:] == pytest.approx(
        errors
    )


def test_forecast_has_no_target_or_test_period_leakage(spark):
    def run_forecast(overrides):
        random = Random(1)
        prices = {
            (name, n): random.randint(5, 9) for name in "AB" for n in range(1, 21)
        } | overrides
        rows = [
            history_row(day(n), name, linux_spot_cost=p)
            for (name, n), p in prices.items()
        ]
        result = forecast_spot_prices(make_df(spark, HISTORY, rows)).collect()
        return {(row.name, row.run_timestamp.day): row.forecast_price for row in result}

    baseline = run_forecast({})
    perturbed = run_forecast({("A", 14): 500})
    assert {key for key in baseline if baseline[key] != perturbed[key]} == {
        ("A", n) for n in range(15, 21)
    }


def test_forecast_falls_back_to_previous_price_without_training_data(spark):
    rows = [history_row(day(n), linux_spot_cost=n) for n in (1, 2, 3)]
    forecasts_df = forecast_spot_prices(make_df(spark, HISTORY, rows))
    assert values(forecasts_df, "previous_price", "forecast_price") == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_clusters_are_converged_compact_and_deterministic(spark, stock_dir):
    clustered_df = size_clusters(spark, stock_dir)
    vcpus, memory, gpus, labels = clustered_df.toPandas().iloc[:, 1:].to_numpy(float).T
    points = np.log2(np.column_stack([vcpus, memory / vcpus, 1 + gpus]))
    assert set(labels) == set(range(6))

    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).all()
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    rerun_df = cluster_sizes(read_history(spark, stock_dir).repartition(5))
    assert_same_rows(rerun_df.collect(), clustered_df.collect())


@pytest.mark.parametrize("points", [1, 6, 7])
def test_small_inputs_produce_no_empty_clusters(spark, points):
    memory_sizes = [1, "1.0001", "1.01", 2, 4_000, 4_001, 10**9][:points]
    rows = [
        history_row(day(1), f"{m}{suffix}", instance_memory=m)
        for m in memory_sizes
        for suffix in "ab"
    ]
    rows.append(history_row(day(1), "no cores", vcpus=0))
    clustered_df = cluster_sizes(make_df(spark, HISTORY, rows))
    assignments = set(values(clustered_df, "instance_memory", "cluster_id"))
    assert len(assignments) == points
    assert {cluster_id for _, cluster_id in assignments} == set(range(min(points, 6)))


@pytest.fixture
def many_sizes_dir(data):
    random = Random(3)

    def make_sku(index):
        pairs = [
            (f"c{i}", min(random.randrange(4), random.randrange(3))) for i in range(16)
        ]
        return sku_record(
            f"S{index}", family=f"F{index // 6}", capabilities=capabilities(*pairs)
        )

    for table in INPUT_TABLES:
        data.add(table, map(make_sku, range(1_100)) if table == SKU_RECORDS else [])
    return data.path


@pytest.mark.parametrize("folder", ["stock_dir", "hostile_dir", "many_sizes_dir"])
def test_similar_sizes_approximate_brute_force_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    capabilities_sql = """
        SELECT name, family, capabilities FROM sku_records
        WHERE resourcetype = 'virtualMachines' AND name <> 'null' AND family <> 'null'
            AND try(json_type(capabilities)) = 'ARRAY'
        ORDER BY record_id"""
    sizes = {}
    for name, family, text in connect(data_dir).sql(capabilities_sql).fetchall():
        entries = [
            entry
            for entry in json.loads(text, parse_int=str)
            if isinstance(entry, dict)
        ]
        pairs = {(entry.get("name"), entry.get("value")) for entry in entries}
        sizes[name] = family, {pair for pair in pairs if None not in pair}

    def compute_similarity(name, other_name):
        (family, pairs), (other_family, other_pairs) = sizes[name], sizes[other_name]
        overlap = len(pairs & other_pairs)
        return overlap and family != other_family and overlap / len(pairs | other_pairs)

    best_scores = {
        name: max(compute_similarity(name, other) for other in sizes) for name in sizes
    }
    matches = similar_sizes(spark, data_dir).collect()
    assert all(
        row.similarity == compute_similarity(row.name, row.similar_name)
        for row in matches
    )
    assert len({row.name for row in matches if row.similarity >= 0.5}) == len(matches)
    near_best_count = sum(
        row.similarity >= best_scores[row.name] - 0.05 for row in matches
    )
    assert near_best_count >= 0.95 * sum(score >= 0.5 for score in best_scores.values())


def test_detects_injected_anomalies_with_few_false_positives(spark, stock_dir):
    # Synthetic anomalies: 1% of meters are mispriced by a factor of ten in every run.
    bucket = pmod(F.hash("meterid", "type"), 200)
    items_df = read_input(spark, stock_dir, PRICE_ITEMS).where("unitprice > 0")
    items_df = scale_prices(
        scale_prices(items_df, "unitprice", bucket == 0, 10),
        "unitprice",
        bucket == 1,
        0.1,
    )
    label = when(bucket == 0, "too_high").when(bucket == 1, "too_low").alias("planted")

    rows = (
        score_prices(items_df)
        .join(items_df.select("item_id", label), "item_id")
        .collect()
    )
    assert len(rows) == items_df.count()
    assert np.mean([row.reason == row.planted for row in rows if row.planted]) >= 0.9
    assert np.mean([row.is_anomaly for row in rows if not row.planted]) <= 0.005


def test_zero_price_is_anomalous_unless_service_has_free_tier(spark):
    free_items = [price_item(0, name, servicename="Messages") for name in "ABC"]
    paid_items = [price_item(1, name) for name in "DEF"]
    anomalous_items = [price_item(price, "D") for price in (0, -1, None)]
    scores_df = score_prices(
        make_df(spark, PRICE_ITEMS, free_items + paid_items + anomalous_items)
    )
    reasons = [row.reason for row in scores_df.orderBy("item_id").collect()]
    assert reasons == [None] * 6 + ["zero", "negative", "no_price"]


def test_peer_comparison_detects_anomaly_when_retail_price_is_also_wrong(spark):
    markups = {"east": 1, "west": 1.1, "north": 1.2, "south": 1.3}
    prices = {
        (f"S{n}", region): 2**n * m for n in range(6) for region, m in markups.items()
    }
    # Synthetic anomalies: one price is ten times too high and one ten times too low.
    prices["S1", "west"] *= 10
    prices["S4", "east"] /= 10
    rows = [
        price_item(f"{p:.4f}", *offer, retailprice=f"{p:.4f}")
        for offer, p in prices.items()
    ]

    flagged_df = score_prices(make_df(spark, PRICE_ITEMS, rows)).where("is_anomaly")
    expected = {"too_high": 2.2, "too_low": 16}
    assert flagged_df.count() == 2
    assert dict(values(flagged_df, "reason", "expected_price")) == pytest.approx(
        expected, rel=0.02
    )
