"""Helpers for joining an operator's findings back to its input rows.

Findings are keyed by ``doc_id`` and ``version``, a hash of the text. Rows that share both are
treated as one document and get the same findings; a different text with the same id gets its own.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, xxhash64

from ratebook.llm.columns import null_to_empty
from ratebook.sinks.scratch import materialize

DOCUMENT_KEY = ("doc_id", "version")


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"),
        _text_hash("text").alias("version"),
        null_to_empty("text").alias("text"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of downstream projections or filters.
    """
    return _with_struct_fields(df.alias("_given"), df.columns, struct_col)


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_struct: Callable[[Column, Column], Column],
) -> DataFrame:
    """Left-join ``findings`` and add the fields of ``build_struct(text, finding)`` as columns.

    ``findings`` must have the document key and a ``finding`` column, with at most one row per
    document. ``finding`` is null for unmatched documents.
    """
    joined = _join_on_document_key(docs, findings, "left")
    return _with_struct_fields(
        joined, docs.columns, build_struct(col("_given.text"), col("_found.finding"))
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``excluded`` (left anti join)."""
    return _join_on_document_key(docs, excluded.select(*DOCUMENT_KEY), "left_anti")


def semi_join_documents(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Return the rows whose document key is in ``included``."""
    return _join_on_document_key(docs, included.select(*DOCUMENT_KEY), "left_semi")


def _text_hash(text_col: str) -> Column:
    return xxhash64(null_to_empty(text_col))


def _join_on_document_key(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    same_id = col("_given.doc_id").eqNullSafe(col("_found.doc_id"))
    same_text = _text_hash("_given.text") == col("_found.version")
    return docs.alias("_given").join(
        materialize(findings).alias("_found"), same_id & same_text, how
    )


def _with_struct_fields(
    df: DataFrame, input_columns: list[str], struct_col: Column
) -> DataFrame:
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_columns = [
        name.replace("`", "``")
        for name in input_columns
        if name.lower() not in field_names
    ]
    return df.select(*(f"_given.`{name}`" for name in passthrough_columns), fields)
