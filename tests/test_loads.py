"""Tests for the catalog and rate loads. Malformed documents are synthetic test data."""

import json
from datetime import date

import pytest

from ratebook.operators.catalog import normalize_records
from ratebook.plans import backfill
from ratebook.schemas.catalog import DISKS, HOSTS, VIRTUAL_MACHINES
from ratebook.schemas.inputs import PRICE_ITEMS, PRICE_PAGES, SKU_EXPORTS, SKU_RECORDS
from ratebook.schemas.table import DECIMAL
from ratebook.sinks.warehouse import RejectedRowsError
from tests.builders import (
    capabilities,
    day,
    export,
    make_df,
    page,
    price_item,
    sku_record,
)
from tests.support import values


@pytest.mark.parametrize(
    "resource", [DISKS, HOSTS, VIRTUAL_MACHINES], ids=lambda r: r.table_name
)
def test_each_capability_populates_only_its_own_column(spark, resource):
    examples = {
        "int": 7,
        DECIMAL: 1.5,
        "boolean": True,
        "string": " x ",
        "date": date(2027, 9, 30),
    }
    expected = [{c.name.lower(): examples[c.kind]} for c in resource.capabilities]
    records = [
        sku_record(capabilities=capabilities((c.name, examples[c.kind])))
        for c in resource.capabilities
    ]
    df = normalize_records(make_df(spark, SKU_RECORDS, records), resource)
    rows = (
        df.orderBy("record_id")
        .select(*[c.column for c in resource.capabilities])
        .collect()
    )
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == expected


def test_misspelled_capability_is_used_only_when_canonical_name_is_absent(spark, data):
    cases = {
        "misspelt": capabilities(MaxNetworkInterfaceS=4),
        "beside a nameless entry": capabilities((None, 1), MaxNetworkInterfaceS=8),
        "both": capabilities(MaxNetworkInterfaceS="many", MaxNetworkInterfaces=2),
        "marked missing": capabilities(
            MaxNetworkInterfaceS=4, MaxNetworkInterfaces="null"
        ),
    }
    data.add(
        SKU_RECORDS,
        [sku_record(name, capabilities=text) for name, text in cases.items()],
    )
    vms_df = backfill.load_virtual_machines(spark, data.path)
    expected = {
        "misspelt": 4,
        "beside a nameless entry": 8,
        "both": 2,
        "marked missing": None,
    }
    assert dict(values(vms_df, "name", "maxnetworkinterfaces")) == expected


def test_rejected_records_are_quarantined_with_errors_and_source_json(
    spark, data, warehouse, output_dir
):
    invalid_capabilities = capabilities(("vCPUs", 2), vCPUs="x", MemoryGB="3,5")
    invalid_record = sku_record(
        "bad", locations='["a", "b"]', capabilities=invalid_capabilities
    )
    data.add(
        SKU_RECORDS,
        [
            sku_record("good"),
            invalid_record,
            sku_record("other", subscriptionid="sub-b"),
        ],
    )

    assert values(
        backfill.load_virtual_machines(spark, data.path, output_dir), "name"
    ) == ["good"]
    [rejected] = warehouse.read("virtualmachines_rejects").collect()
    assert (
        rejected.faults
        == "locations: not_single; MemoryGB: unreadable; vCPUs: repeated; "
    )
    assert json.loads(rejected.source_json)["capabilities"] == invalid_capabilities

    sub_b_df = backfill.load_virtual_machines(
        spark, data.path, subscription="sub-b", strict=True
    )
    assert values(sub_b_df, "name") == ["other"]


def test_strict_load_raises_on_rejects_and_leaves_table_unchanged(
    spark, data, warehouse, output_dir
):
    data.add(PRICE_ITEMS, [price_item(1)])
    backfill.normalize_rates(spark, data.path, output_dir, strict=True)
    data.add(PRICE_ITEMS, [price_item(2), price_item(3, effectivestartdate="pending")])
    with pytest.raises(RejectedRowsError):
        backfill.normalize_rates(spark, data.path, output_dir, strict=True)
    assert values(warehouse.read("rates"), "unit_price") == [1]


def test_backfill_overwrites_only_runs_present_in_input(
    spark, data, warehouse, output_dir
):
    def make_snapshot(name, run_day):
        return sku_record(name, resourcetype="snapshots", run_ts=day(run_day))

    first_file = data.add(
        SKU_RECORDS,
        [
            make_snapshot("kept", 17),
            make_snapshot("old", 18),
            make_snapshot("gone", 19),
        ],
    )
    backfill.load_snapshots(spark, data.path, output_dir)
    first_file.unlink()
    data.add(
        SKU_RECORDS,
        [
            make_snapshot("new", 18),
            make_snapshot("new", 18),
            sku_record(run_ts=day(19)),
        ],
    )
    backfill.load_snapshots(spark, data.path, output_dir)

    snapshots_df = warehouse.read("snapshots")
    assert values(snapshots_df, "name") == ["kept", "new", "new"]
    assert len(set(values(snapshots_df, "id"))) == 3


def test_matrix_rerun_overwrites_existing_rows(spark, data, output_dir):
    data.add(SKU_RECORDS, [sku_record()])
    for price in (1, 2):
        data.add(PRICE_ITEMS, [price_item(price)])
        matrix_df = backfill.vm_price_matrix(spark, data.path, output_dir)
        assert values(matrix_df, "linux_on_demand_cost") == [price]
