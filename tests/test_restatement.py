"""Tests for restating snapshots with late-arriving data."""

import pytest

from ratebook.plans import restatement
from ratebook.plans.restatement import matrix_restatement
from ratebook.schemas.inputs import DELIVERIES, PRICE_ITEMS, SKU_RECORDS
from ratebook.schemas.matrix import HISTORY
from tests.builders import day, manifest, price_item, sku_record
from tests.support import values

CORRECTION_COLUMNS = ("name", "old_price", "new_price", "is_new_row")


def test_late_data_restatement_is_atomic_and_idempotent(
    spark, data, warehouse, output_dir, monkeypatch
):
    late = {"landed_at": day(19)}
    data.add(
        DELIVERIES,
        [manifest(day(17), day(18)), manifest(day(17), day(25)), manifest(day(18))],
    )
    data.add(
        SKU_RECORDS, [sku_record(), sku_record("B", **late), sku_record(run_ts=day(18))]
    )
    data.add(
        PRICE_ITEMS,
        [price_item(1, landed_at=day(18)), price_item(2, **late), price_item(3, "B")],
    )
    data.add(
        PRICE_ITEMS,
        [price_item(7, run_ts=day(18)), price_item(7, run_ts=day(18), **late)],
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(restatement, "price_corrections", lambda *matrices: 1 / 0)
        matrix_restatement(spark, data.path, output_dir)
    assert values(warehouse.read(HISTORY), "linux_on_demand_cost") == [1, 7]
    unchanged_partition = warehouse.current().folders(HISTORY.name)[1]

    expected = [("A", 1, 2, False), ("B", None, 3, True)]
    assert (
        values(matrix_restatement(spark, data.path, output_dir), *CORRECTION_COLUMNS)
        == expected
    )
    restated_version = warehouse.current()
    assert values(restated_version.read(HISTORY), "linux_on_demand_cost") == [2, 3, 7]
    assert unchanged_partition in restated_version.folders(HISTORY.name)
    matrix_restatement(spark, data.path, output_dir)
    assert warehouse.current().state == restated_version.state

    data.add(PRICE_ITEMS, [price_item(5, **late)])
    assert values(
        matrix_restatement(spark, data.path, output_dir), *CORRECTION_COLUMNS
    )[0] == ("A", 1, 5, False)
