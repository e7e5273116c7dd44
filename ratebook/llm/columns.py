"""String and array column expressions shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from ratebook.functions.binding import let

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    return split_on_spaces(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "))


def split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. A one-character split is much faster than a regex."""
    return array_remove(split(text, " "), "")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds; null or empty text yields one empty line."""
    return split(null_to_empty(text), "\n")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running totals, in log2(n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(elements: Column) -> Column:
        last_step = log2(size(elements) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), elements, scan_step)

    return let(values, scan)
