"""Tests for the catalog jobs, using inline rows and hand-computed expected results."""

import json

from ratebook.plans.backfill import load_availability_sets
from ratebook.reports.catalog import availability, fitting, turnover
from ratebook.reports.catalog import capabilities as capability_reports
from ratebook.reports.feed.rejects import capability_rejects
from ratebook.schemas.inputs import DELIVERIES, PRICE_ITEMS, SKU_RECORDS
from tests.builders import capabilities, day, manifest, price_item, sku_record
from tests.support import assert_columns

HOST_RESOURCE_TYPE = "hostGroups/hosts"


def record(name="A", *pairs, location="east", **overrides):
    return sku_record(name, location, capabilities=capabilities(*pairs), **overrides)


def make_zonal_record(name, zones, *restrictions):
    location_info = json.dumps([{"location": "East", "zones": zones}])
    entries = [
        {
            "type": restriction_type,
            "values": ["EAST"],
            "restrictionInfo": {"zones": restricted_zones},
            "reasonCode": reason,
        }
        for restriction_type, restricted_zones, reason in restrictions
    ]
    return sku_record(
        name, locationinfo=location_info, restrictions=json.dumps(entries)
    )


def test_availability_sets_store_fault_domain_count_as_normalized_string(spark, data):
    counts = {
        "a": [" 03 "],
        "b": ["null"],
        "c": [],
        "unreadable": ["1.5"],
        "repeated": [2, 2],
    }
    common = {
        "resourcetype": "availabilitySets",
        "locationinfo": "null",
        "restrictions": "[]",
    }
    for name, raw_counts in counts.items():
        pairs = [("MaximumPlatformFaultDomainCount", count) for count in raw_counts]
        data.add(SKU_RECORDS, [record(name, *pairs, tier="null", **common)])
    assert_columns(
        load_availability_sets(spark, data.path),
        "name maximumplatformfaultdomaincount locations locationsinfo restrictions tier",
        [
            (*row, '["east"]', "null", None, None)
            for row in [("a", "3"), ("b", None), ("c", None)]
        ],
    )


def test_capability_rejects_report_every_validation_error(spark, data):
    invalid = [
        ("vCPUs", "x"),
        ("vCPUs", 2),
        ("GPUs", 3_000_000_000),
        ("MaxNetworkInterfaceS", "x"),
    ]
    valid = [
        ("MaxNetworkInterfaces", 2),
        ("MaxNetworkInterfaceS", "x"),
        ("vcpus", "x"),
        ("ACUs", "null"),
    ]
    data.add(
        SKU_RECORDS, [record("A", *invalid, locations='["a","b"]'), record("B", *valid)]
    )
    expected = [
        ("vCPUs", "repeated"),
        ("GPUs", "unreadable"),
        ("MaxNetworkInterfaceS", "unreadable"),
        ("locations", "not_single"),
    ]
    assert_columns(capability_rejects(spark, data.path), "field_name reason", expected)


def test_capability_profile_counts_entries_records_and_untrimmed_values(spark, data):
    data.add(
        SKU_RECORDS, [record("A", ("vCPUs", 2), ("vCPUs", " 2"), ("vcpus", "null"))]
    )
    data.add(SKU_RECORDS, [record("A", ("vCPUs", 2), run_ts=day(18))])
    data.add(SKU_RECORDS, [record("A", ("vCPUs", 2), resourcetype=None)])
    assert_columns(
        capability_reports.capability_profile(spark, data.path),
        "resourcetype entry_count record_count value_count missing_count last_run is_loaded",
        [
            ("virtualMachines", 3, 2, 2, 0, day(18), True),
            ("virtualMachines", 1, 1, 0, 1, day(17), False),
            (None, 1, 1, 1, 0, day(17), False),
        ],
    )


def test_capability_changes_compare_against_last_run_with_capabilities(spark, data):
    data.add(SKU_RECORDS, [record("A", ("x", 10), ("x", 9), ("gone", 1), ("same", 1))])
    data.add(SKU_RECORDS, [record("A", run_ts=day(18))])
    updated = [("x", 10), ("gone", "null"), ("same", 1), ("new", 2)]
    data.add(SKU_RECORDS, [record(name, *updated, run_ts=day(19)) for name in "AB"])
    assert_columns(
        capability_reports.capability_changes(spark, data.path),
        "name previous_run old_value new_value",
        [("A", day(17), *change) for change in [("9", "10"), ("1", None), (None, "2")]],
    )


def test_restrictions_mark_zones_and_offers_unavailable(spark, data):
    zone_restrictions = [
        ("Zone", ["2"], "b"),
        ("Zone", ["2"], "a"),
        ("Zone", ["3"], None),
    ]
    data.add(
        SKU_RECORDS,
        [
            make_zonal_record("A", ["1", "2", "3"], *zone_restrictions),
            make_zonal_record("B", [], ("Location", [], "q")),
        ],
    )
    data.add(SKU_RECORDS, [sku_record("C", locationinfo="[{")])
    data.add(PRICE_ITEMS, [price_item(1, name) for name in "ABC"])
    assert_columns(
        availability.vm_zone_availability(spark, data.path),
        "name location zone_name is_usable reason_code",
        [
            ("A", "east", "1", True, None),
            ("A", "east", "2", False, "a"),
            ("A", "east", "3", False, None),
            ("B", "east", None, False, "q"),
        ],
    )
    assert_columns(
        availability.deployable_price_matrix(spark, data.path),
        "name is_deployable usable_zones reason_code",
        [("A", True, 1, "a"), ("B", False, 0, "q"), ("C", None, None, None)],
    )


def test_feature_coverage_ignores_duplicate_or_invalid_capabilities(spark, data):
    data.add(
        SKU_RECORDS,
        [record("A", ("GPUs", 1), ("vCPUs", 4), location="EAST"), record("A")],
    )
    data.add(
        SKU_RECORDS,
        [record("a", ("GPUs", 0), ("RdmaEnabled", "y"), ("vCPUs", 8), ("vCPUs", 8))],
    )
    data.add(
        SKU_RECORDS,
        [record("null", ("GPUs", 1)), record("B", ("CpuArchitectureType", "arm64"))],
    )
    assert_columns(
        availability.region_feature_coverage(spark, data.path),
        "location size_count gpu_sizes arm_sizes rdma_sizes max_vcpus max_memory_gb",
        [("east", 3, 1, 0, 1, 4, None)],
    )


def test_host_packing_and_break_even_vm_counts(spark, data):
    vms = {
        "a": (3, "0.3"),
        "b": (10, "0.89"),
        "c": (2, "0.4"),
        "d": (1, 0),
        "big": (11, 9),
    }
    data.add(
        SKU_RECORDS,
        [record(name, ("vCPUs", n), family="F") for name, (n, _) in vms.items()],
    )
    data.add(
        SKU_RECORDS,
        [
            record("H", ("vCPUs", n), family="F", resourcetype=HOST_RESOURCE_TYPE)
            for n in (8, 10)
        ],
    )
    data.add(SKU_RECORDS, [record("other", ("vCPUs", 1), family="f")])
    data.add(PRICE_ITEMS, [price_item(price, name) for name, (_, price) in vms.items()])
    ignored = [
        price_item(5, "H", type="Reservation"),
        price_item(5, "H", effectivestartdate="?"),
    ]
    data.add(PRICE_ITEMS, [price_item("0.9", "H"), price_item("0.1", "H"), *ignored])
    assert_columns(
        fitting.host_packing(spark, data.path),
        "vm_name vms_per_host spare_vcpus",
        [("a", 3, 1), ("b", 1, 0), ("c", 5, 0), ("d", 10, 0)],
    )
    assert_columns(
        fitting.host_break_even(spark, data.path),
        "vm_name full_host_cost_per_vm break_even_vms",
        [("a", 0.3, 3), ("b", 0.9, None), ("c", 0.18, 3)],
    )


def test_selects_smallest_disk_that_meets_requirements(spark, data):
    disks = [
        ("slow", 64, 199),
        ("fast", 64, 9_999),
        ("first", 64, 200),
        ("second", 64, 200),
    ]
    for name, size, iops in [*disks, ("large", 512, 2_000)]:
        pairs = ("MaxSizeGiB", size), ("MaxIOps", iops)
        data.add(
            SKU_RECORDS,
            [record(name, *pairs, resourcetype="disks", locations='["a",1,"b"]')],
        )
    assert_columns(
        fitting.disk_selection(spark, data.path),
        "location need_gib name",
        [
            (region, *choice)
            for region in "ab"
            for choice in [(64, "first"), (512, "large")]
        ],
    )


def test_size_lineage_stops_at_root_unknown_parent_or_cycle(spark, data):
    edges = ["BA", "CA", "CB", "DX", "EE", "FE"]
    data.add(
        SKU_RECORDS,
        [record(), *[record(size, ("ParentSize", parent)) for size, parent in edges]],
    )
    assert_columns(
        capability_reports.size_lineage(spark, data.path),
        "name parent_name root_name depth lineage_status",
        [
            ("A", None, "A", 0, "ok"),
            ("B", "A", "A", 1, "ok"),
            ("C", "B", "A", 2, "ok"),
            ("D", "X", "X", 1, "unknown_root"),
            ("E", "E", None, None, "loop"),
            ("F", "E", None, None, "loop"),
        ],
    )


def test_catalog_changes_skip_runs_without_manifest(spark, data):
    data.add(DELIVERIES, [manifest(day(17)), manifest(day(19))])
    for run_day, names in [(17, "AAB"), (18, "X"), (19, "BC")]:
        data.add(SKU_RECORDS, [sku_record(name, run_ts=day(run_day)) for name in names])
    assert_columns(
        turnover.catalog_changes(spark, data.path),
        "previous_run run_ts name change_kind",
        [(day(17), day(19), "A", "removed"), (day(17), day(19), "C", "added")],
    )
