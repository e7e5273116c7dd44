"""Parse feed strings into typed values. Every parser returns null for invalid input.

Spark's casts accept more than the feed formats allow (tabs, non-ASCII digits, a bare year as a
date), so the format is validated first. Leading and trailing spaces are ignored.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, sha2, substring, unhex, when

from ratebook.schemas.table import DECIMAL, TIMESTAMP

# The catalog's placeholder for a missing value.
NULL_MARKER = "null"

# Accepted input formats.
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DAY = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
_TRUE = r"(?i:true|tru|tr|t|yes|ye|y|on|1)"
_FALSE = r"(?i:false|fals|fal|fa|f|no|n|off|of|0)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def without_null_marker(text: Column) -> Column:
    """Replace the exact string ``null`` with null; keep all other text, including ``NULL``."""
    return when(text != NULL_MARKER, text)


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of long text in equality comparisons."""
    return unhex(sha2(text, 256))


def read_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("int"))


def read_decimal(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, rounding half up to ten places."""
    # Even try_cast throws on a huge negative exponent, so first replace values that round to zero.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-11
    number = when(rounds_to_zero, "0").otherwise(text).try_cast(DECIMAL)
    return when(_matches_pattern(text, _NUMBER), number)


def read_boolean(text: Column) -> Column:
    """Parse a boolean keyword or an unambiguous prefix of one, ignoring case."""
    return when(_matches_pattern(text, _TRUE), True).when(
        _matches_pattern(text, _FALSE), False
    )


def read_date(text: Column) -> Column:
    """Parse a valid date formatted like ``2027-09-30`` or ``9/30/2027``."""
    reordered = regexp_replace(text, _MONTH_FIRST_DAY, "$3-$1-$2")
    return (
        when(_matches_pattern(text, _ISO_DAY), text)
        .when(_matches_pattern(text, _MONTH_FIRST_DAY), reordered)
        .try_cast("date")
    )


def leading_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` prefix as a date, ignoring any time and offset."""
    return when(text.rlike(rf"\A{_ISO_DAY}"), substring(text, 1, 10).try_cast("date"))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Timestamps are truncated to midnight of the leading date."""
    parsers = {
        "string": lambda value: value,
        "int": read_int,
        "boolean": read_boolean,
        "date": read_date,
        DECIMAL: read_decimal,
        TIMESTAMP: lambda value: leading_date(value).cast(TIMESTAMP),
    }
    return parsers[data_type](text)


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal unaffected by the system or session time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"Give times in UTC and without a zone, not {timestamp.isoformat()}"
        )
    return lit(timestamp.isoformat()).cast(TIMESTAMP)


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a naive timestamp to Unix epoch microseconds, regardless of the session time zone."""
    seconds = (timestamp - time_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
