"""Tests for the command-line interface."""

import pytest

from ratebook import cli
from ratebook.jobs import find_jobs
from ratebook.schemas.inputs import PRICE_PAGES
from ratebook.schemas.matrix import HISTORY
from tests.builders import day, history_row, page, price_item
from tests.support import assert_matches_statement, assert_same_rows, values


@pytest.fixture
def ratebook(spark, monkeypatch, capsys):
    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return run_cli


def test_jobs_are_listed_with_descriptions(ratebook):
    lines = ratebook("jobs").splitlines()
    assert [line.split()[0] for line in lines] == list(find_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_saves_result(spark, ratebook, stock_dir, tmp_path):
    ratebook("run", "cheapest_fit", "--input", stock_dir, "--save", tmp_path / "result")
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_statement(result, "cheapest_fit", stock_dir)


def test_run_rejects_unsupported_job_option(ratebook, stock_dir):
    with pytest.raises(SystemExit, match="takes no strict"):
        ratebook("run", "cheapest_fit", "--input", stock_dir, "--strict")


def test_run_forwards_timestamp_option_and_saves_csv(spark, ratebook, data, tmp_path):
    data.add(
        HISTORY, [history_row(day(run_day), price=run_day) for run_day in (1, 2, 3)]
    )
    save_args = ["--save", tmp_path / "result", "--format", "csv"]
    ratebook(
        "run",
        "matrix_as_of",
        "--input",
        data.path,
        "--as-of",
        "2025-02-02T12:00",
        *save_args
    )
    result = spark.read.csv(str(tmp_path / "result"), header=True)
    expected = [("2025-02-02T00:00:00.000000", "2.0000000000")]
    assert values(result, "run_timestamp", "linux_on_demand_cost") == expected


def test_missing_input_error_includes_table_name(ratebook, tmp_path):
    with pytest.raises(SystemExit, match="no files of vm_pricing_history"):
        ratebook("run", "cheapest_fit", "--input", tmp_path)


def test_compacting_streamed_table_preserves_rows_and_ids(
    ratebook, data, warehouse, output_dir
):
    def ingest(*prices):
        for price in prices:
            data.add(PRICE_PAGES, [page([price_item(price)])])
        batch_args = ["--files-per-batch", 1]
        ratebook(
            "run",
            "stream_rates_ingest",
            "--input",
            data.path,
            *warehouse_args,
            *batch_args
        )
        return warehouse.read("rates")

    warehouse_args = ["--warehouse", output_dir]
    streamed = ingest(1, 2)
    ratebook("compact", "rates", *warehouse_args)
    compacted = warehouse.read("rates")
    assert (len(streamed.inputFiles()), len(compacted.inputFiles())) == (2, 1)
    assert_same_rows(compacted.collect(), streamed.collect())
    assert ratebook("unused", *warehouse_args).count("/rates/write=") == 2
    assert len(set(values(ingest(3), "id"))) == 3
