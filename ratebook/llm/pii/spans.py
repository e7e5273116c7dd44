"""Column expressions that find certain and candidate PII spans in text.

A span has a ``kind``, a ``start`` and an exclusive ``end`` as 0-based code point offsets. Regex
quantifiers are possessive or bounded, and a match can begin only at the start of a character run,
so no input causes deep recursion or quadratic backtracking.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from ratebook.functions.binding import let
from ratebook.llm.columns import prefix_scan

KINDS = ("email", "ip", "card", "phone")
_CONTEXT_CHARS = 32
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Pattern:
    """A regex for one kind of PII, applied only to texts that match the ``hint`` prefilter."""

    kind: str
    hint: str
    regex: str


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether the digits have a payment card length (13 to 19) and a valid Luhn checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")


def _is_card(value: Column) -> Column:
    return passes_luhn(extract_digits(value))


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# Strict patterns, each mapped to the validator that confirms a match is PII.
_CERTAIN_PATTERNS: dict[Pattern, Callable[[Column], Column]] = {
    Pattern("email", "@", _EMAIL): isnotnull,
    Pattern("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"): _is_ip,
    Pattern("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++"): _is_card,
    Pattern("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"): _is_phone,
}

_MAILBOX = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+"
_AT = r"(?: ?@ ?| at | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_LABEL = r"[\p{L}0-9-]{1,63}+"
# Loose patterns that also match obfuscated and local formats, with many false positives.
_CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"(?i)@|[ \[(]at[ \])]",
        rf"(?i){_MAILBOX}{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,4}}",
    ),
    Pattern(
        "ip",
        ":",
        r"(?<![\p{Alnum}:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){1,7}(?!\p{Alnum})",
    ),
    Pattern(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| dot )[0-9]{1,3}){3}(?![0-9])",
    ),
    Pattern("card", "[0-9]", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    Pattern(
        "card", "[0-9]", r"(?<![0-9])[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5}(?![0-9])"
    ),
    Pattern(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:(?:\+|00)[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    Pattern(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{2} ?|0)[0-9](?:[ .-][0-9]{2}){4}(?![0-9])",
    ),
)
_HINTS = sorted(
    {pattern.hint for pattern in (*_CERTAIN_PATTERNS, *_CANDIDATE_PATTERNS)}
)


def find_spans(text: Column) -> Column:
    """Return a struct of ``certain`` spans, sorted by kind and start, and ``proposed`` candidates.

    Spans from different patterns may overlap. Besides its offsets, each span has its ``value`` and
    the context ``before`` and ``after`` it, which stops at adjacent matches of the same pattern.
    """

    def match_patterns(hint_flags: Column) -> Column:
        def match_pattern(pattern: Pattern) -> Column:
            search_text = when(hint_flags[_HINTS.index(pattern.hint)], text).otherwise(
                ""
            )
            return _find_matches(search_text, pattern)

        def match_and_validate(pattern: Pattern) -> Column:
            return F.filter(
                match_pattern(pattern),
                lambda span: _CERTAIN_PATTERNS[pattern](span["value"]),
            )

        return struct(
            concat(*map(match_and_validate, _CERTAIN_PATTERNS)).alias("certain"),
            concat(*map(match_pattern, _CANDIDATE_PATTERNS)).alias("proposed"),
        )

    return let(array(*(text.rlike(hint) for hint in _HINTS)), match_patterns)


def _find_matches(text: Column, pattern: Pattern) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from the gaps between them."""

    def locate_matches(values: Column) -> Column:
        def build_spans(gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                return struct(
                    lit(pattern.kind).alias("kind"),
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                )

            end_deltas = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(prefix_scan(end_deltas, lambda a, b: a + b), build_span)

        return let(when(size(values) > 0, split(text, pattern.regex)), build_spans)

    return let(regexp_extract_all(text, lit(pattern.regex), 0), locate_matches)
