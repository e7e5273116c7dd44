"""Tests for the market and history jobs, using inline rows and hand-computed expected results."""

from datetime import date
from decimal import Decimal

from ratebook.reports.history import changes, presence, spot
from ratebook.reports.market import regions, sizes, terms
from ratebook.schemas.inputs import SKU_RECORDS
from ratebook.schemas.matrix import HISTORY
from tests.builders import capabilities, day, history_row, sku_record
from tests.support import assert_columns


def make_offer(name="A", location="east", price=1, **overrides):
    return history_row(day(1), name, location, price, **overrides)


def make_sized_offer(name, vcpus, memory, price, gpus=None):
    return make_offer(
        name, price=price, vcpus=vcpus, instance_memory=memory, instance_storage=gpus
    )


def spot_prices(prices):
    return [
        history_row(day(run_day), linux_spot_cost=price) for run_day, price in prices
    ]


def test_region_comparison_uses_highest_positive_price_per_offer(spark, data):
    prices = [("A", "b", 2), ("A", "a", 2), ("A", "c", 1), ("A", "c", 8), ("A", "d", 0)]
    data.add(
        HISTORY,
        [
            make_offer(*row)
            for row in [*prices, ("B", "a", 9), ("B", "c", 1), ("C", "e", 5)]
        ],
    )
    assert_columns(
        regions.cheapest_region(spark, data.path),
        "name os cheapest_location lowest_price highest_price location_count",
        [
            ("A", "linux", "a", 2, 8, 3),
            ("B", "linux", "c", 1, 9, 2),
            ("C", "linux", "e", 5, 5, 1),
        ],
    )
    assert_columns(
        regions.regional_price_index(spark, data.path),
        "location size_count price_index cheapest_count",
        [("a", 2, 3.0, 1), ("b", 1, 1.0, 1), ("c", 2, 2.0, 1)],
    )


def test_cheapest_fit_includes_offers_that_exactly_meet_requirements(spark, data):
    data.add(
        HISTORY,
        [
            make_sized_offer("b", 2, 4, 1),
            make_sized_offer("a", 2, 8, 1),
            make_sized_offer("gpu", 8, 32, 9, gpus=1),
        ],
    )
    data.add(
        HISTORY,
        [make_sized_offer("small", 2, 3.9, 0.5), make_sized_offer("free", 64, 256, 0)],
    )
    assert_columns(
        sizes.cheapest_fit(spark, data.path),
        "need_vcpus need_gpus name candidate_count",
        [(2, 0, "a", 3), (4, 0, "gpu", 1), (8, 1, "gpu", 1)],
    )


def test_unit_costs_are_ranked_after_rounding(spark, data):
    data.add(HISTORY, [make_sized_offer(name, 3, None, 2) for name in "bcdefg"])
    data.add(HISTORY, [make_sized_offer("a", 1, 0, "0.6666666667", gpus=2)])
    vcpu_ranking = [
        ("vcpu", rank, name, Decimal("0.6666666667"))
        for rank, name in enumerate("abcde", 1)
    ]
    assert_columns(
        sizes.unit_cost_ranking(spark, data.path),
        "unit_kind cost_rank name unit_cost",
        [*vcpu_ranking, ("gpu", 1, "a", Decimal("0.3333333334"))],
    )


def test_pareto_frontier_keeps_tied_offers(spark, data):
    dominated = [
        make_sized_offer("dearer", 4, 8, 3),
        make_sized_offer("smaller", 4, 7, 2),
        make_sized_offer("unpriced", 9, 9, None),
    ]
    pareto_optimal = [
        make_sized_offer("a", 4, 8, 2),
        make_sized_offer("b", 4, 8, 2, 0),
        make_sized_offer("c", 1, 1, 1),
        make_sized_offer("d", 1, 1, 9, 1),
    ]
    data.add(HISTORY, dominated + pareto_optimal)
    assert_columns(sizes.price_frontier(spark, data.path), "name", zip("abcd"))


def test_retiring_size_is_replaced_by_cheapest_non_retiring_size(spark, data):
    retirement_dates = [
        ("old", " 9/30/2027"),
        ("old", "2028-01-01"),
        ("huge", "2026-01-01"),
        ("a", "2027-02-30"),
    ]
    data.add(
        SKU_RECORDS,
        [
            sku_record(n, capabilities=capabilities(RetirementDateUtc=d))
            for n, d in retirement_dates
        ],
    )
    data.add(
        HISTORY,
        [
            make_sized_offer("old", 2, 8, 1),
            make_sized_offer("huge", 64, 512, 1),
            make_sized_offer("small", 2, 7, 1),
        ],
    )
    data.add(HISTORY, [make_sized_offer("b", 4, 8, 3), make_sized_offer("a", 2, 8, 3)])
    assert_columns(
        sizes.retiring_size_replacements(spark, data.path),
        "name retirement_date replacement_name replacement_price",
        [("old", date(2027, 9, 30), "a", 3), ("huge", date(2026, 1, 1), None, None)],
    )


def test_discounts_include_negative_values_and_use_exact_median(spark, data):
    prices = dict(zip("abcde", [1, 4, 8, 15, 0]))
    data.add(
        HISTORY,
        [
            make_offer(name, price=10, linux_spot_cost=cost)
            for name, cost in prices.items()
        ],
    )
    assert_columns(
        terms.purchase_model_discounts(spark, data.path),
        "os purchase_model offer_count mean_discount median_discount max_discount",
        [("linux", "spot_cost", 4, 0.3, 0.4, 0.9)],
    )


def test_prefers_savings_plan_over_reservation_on_tie(spark, data):
    tied_prices = {"linux_savings_price_1_year": 1, "linux_reservation_1_year": 1}
    data.add(
        HISTORY,
        [
            make_offer(
                price=2,
                linux_savings_price_3_years=0,
                linux_reservation_3_years=3,
                **tied_prices
            )
        ],
    )
    assert_columns(
        terms.best_purchase_model(spark, data.path),
        "term_years purchase_model committed_price break_even_share",
        [(1, "savings", 1, 0.5), (3, "reservation", 3, 1.5)],
    )


def test_windows_premium_weights_regions_equally(spark, data):
    costs = [("a", 6), ("a", 6), ("b", 1), ("c", 0)]
    data.add(
        HISTORY,
        [
            make_offer("A", region, 2, windows_on_demand_cost=cost)
            for region, cost in costs
        ],
    )
    assert_columns(
        terms.windows_premium(spark, data.path),
        "location_count min_premium mean_premium max_premium",
        [(2, -0.5, 0.75, 2.0)],
    )


def test_offer_missing_from_snapshot_counts_as_gap_and_closes_validity_period(
    spark, data
):
    prices = [(1, 1), (2, 1), (5, 1), (6, None), (8, None)]
    data.add(
        HISTORY, [history_row(day(run_day), price=price) for run_day, price in prices]
    )
    data.add(HISTORY, [history_row(day(4), location="west", price=7)] * 2)
    assert_columns(
        changes.price_validity_periods(spark, data.path),
        "linux_on_demand_cost valid_from valid_to snapshot_count",
        [
            (1, day(1), day(4), 2),
            (1, day(5), day(6), 1),
            (None, day(6), None, 2),
            (7, day(4), day(5), 1),
        ],
    )
    assert_columns(
        presence.offer_lifecycle(spark, data.path),
        "location last_seen snapshot_count gap_count is_new is_withdrawn rollout_days",
        [
            ("east", day(8), 5, 1, False, False, 0),
            ("west", day(4), 1, 0, True, True, 3),
        ],
    )


def test_daily_price_series_forward_fills_last_observation(spark, data):
    data.add(HISTORY, spot_prices([(1, 9), (1.5, 2), (2, 0), (4, 3), (5, None)]))
    assert_columns(
        spot.daily_price_series(spark, data.path),
        "price_date spot_price age_days",
        [
            (date(2025, 2, n), *rest)
            for n, *rest in [(1, 2, 0), (2, 2, 1), (3, 2, 2), (4, 3, 0)]
        ],
    )


def test_rolling_window_excludes_observations_exactly_one_week_old(spark, data):
    data.add(HISTORY, spot_prices([(1, 1), (2, 3), (2, 2), (8, 3)]))
    assert_columns(
        spot.spot_volatility(spark, data.path),
        "run_timestamp observation_count mean_price stddev_price lowest_price",
        [
            (day(1), 1, 1.0, None, 1),
            (day(2), 2, 2.0, 2**0.5, 1),
            (day(8), 2, 3.0, 0.0, 3),
        ],
    )


def test_spot_spike_must_exceed_baseline_by_more_than_50_percent(spark, data):
    data.add(HISTORY, spot_prices(enumerate([2, 2, 2, 2, 2, 2, 9, 3, 4, 3, 9], 1)))
    assert_columns(
        spot.spot_spikes(spark, data.path),
        "run_timestamp spot_price baseline_price recovered_at",
        [(day(9), 4, 2, day(10)), (day(11), 9, 3, None)],
    )


def test_chained_index_uses_only_offers_priced_in_consecutive_snapshots(spark, data):
    prices = [
        (1, "A", 1),
        (1, "B", 1),
        (2, "A", 4),
        (2, "B", 1),
        (2, "C", 99),
        (3, "D", 5),
    ]
    data.add(
        HISTORY,
        [
            history_row(day(run_day), name, price=price)
            for run_day, name, price in prices
        ],
    )
    assert_columns(
        changes.chained_price_index(spark, data.path),
        "run_timestamp matched_count link_ratio price_index",
        [(day(1), 0, 1.0, 100.0), (day(2), 2, 2.0, 200.0), (day(3), 0, 1.0, 200.0)],
    )


def test_snapshot_is_partial_below_90_percent_of_baseline_count(spark, data):
    counts = {1: 10, 2: 9, 3: 8}
    data.add(
        HISTORY,
        [history_row(day(run_day)) for run_day, n in counts.items() for _ in range(n)],
    )
    assert_columns(
        presence.partial_snapshots(spark, data.path),
        "price_count offer_count usual_price_count is_partial",
        [(10, 1, None, False), (9, 1, 10.0, False), (8, 1, 9.5, True)],
    )
