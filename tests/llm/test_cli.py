"""Tests for the text operators' CLI."""

import pytest
from pyspark.errors import AnalysisException

from ratebook.llm import cli
from ratebook.llm.tables import CONVERSATIONS
from tests.llm.corpus import make_df
from tests.support import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_saves_result_as_parquet(spark, tmp_path):
    # The conversation is synthetic.
    turns = [(7, i, role, "hello") for i, role in enumerate(["user", "assistant"] * 2)]
    make_df(spark, turns, CONVERSATIONS.schema).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    cli.main(
        ["chat_examples", "--input", str(tmp_path), "--save", f"{tmp_path}/examples"]
    )
    saved = spark.read.parquet(f"{tmp_path}/examples")
    assert values(saved, "conv_id", "n_turns", "trainable") == [
        (7, 2, True),
        (7, 4, True),
    ]


def test_does_not_overwrite_existing_directory(stock_dir, tmp_path):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["url_verdicts", "--input", stock_dir, "--save", str(tmp_path)])
    assert (tmp_path / "earlier").read_text() == "kept"


def test_exits_with_name_of_missing_table(tmp_path):
    with pytest.raises(SystemExit, match="pages"):
        cli.main(["url_verdicts", "--input", str(tmp_path)])
