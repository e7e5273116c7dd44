"""Allow or block pages by URL, using explicit rules first and then a weighted vocabulary.

An Aho-Corasick automaton finds all terms in a URL in a single pass, regardless of vocabulary size.
Rows are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    struct,
    when,
)

from ratebook.functions.binding import let
from ratebook.llm.columns import ascii_lower, null_to_empty
from ratebook.llm.documents import with_struct_fields

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = "strict array<string>, soft array<string>, weight double"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms. One strict term blocks a URL; soft terms block in combination.

    That takes at least ``min_soft_terms`` distinct terms totalling at least ``min_soft_weight``.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# Terms typical of URLs for adult, gambling, drug, piracy and link-spam sites.
DEFAULT_VOCABULARY = Vocabulary(
    strict=frozenset(
        "camgirl casino casinos cialis hentai keygen porn porno sportsbook viagra warez xxx".split()
    ),
    soft={
        **dict.fromkeys(
            "adult bets betting escort gambling nude payday pills spam".split(), 0.75
        ),
        **dict.fromkeys(
            "ads bet crack dating jackpot poker replica sex slots track".split(), 0.5
        ),
        **dict.fromkeys(
            "bonus cheap click farm free girls hot loan prize win x".split(), 0.25
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Classify each row's ``url``, adding a ``verdict`` and the columns that explain it.

    - ``host``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased.
    - ``path``: the text after the host up to ``?`` or ``#``.
    - ``rule``: the longest matching rule, with ties going to the first listed; null if none match.
    - ``strict_terms``, ``soft_terms``, ``soft_weight``: the terms found in the percent-decoded URL.
      A term counts once and must not be adjacent to a letter, so ``sex`` does not match ``essex``.
    - ``verdict``: taken from the matching rule, falling back to the vocabulary.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Long URLs
    are not truncated. Rows are classified independently, so duplicates are preserved and empty
    input gives empty output. Input columns with the same names as output columns are overwritten.
    """

    def classify(parsed: Column) -> Column:
        host = parsed["host"]
        path = parsed["path"]
        hits = parsed["hits"]
        rule = _longest_matching_rule(host, path, rules)
        blocked = (size(hits["strict"]) > 0) | (
            (size(hits["soft"]) >= vocabulary.min_soft_terms)
            & (hits["weight"] >= vocabulary.min_soft_weight)
        )
        return struct(
            host.alias("host"),
            path.alias("path"),
            rule["name"].alias("rule"),
            coalesce(rule["verdict"], when(blocked, BLOCK).otherwise(ALLOW)).alias(
                "verdict"
            ),
            hits["strict"].alias("strict_terms"),
            hits["soft"].alias("soft_terms"),
            hits["weight"].alias("soft_weight"),
        )

    url = null_to_empty("url")
    url_parts = struct(
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        _term_hits(url, vocabulary).alias("hits"),
    )
    return with_struct_fields(pages, let(url_parts, classify))


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & path.startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _term_hits(url: Column, vocabulary: Vocabulary) -> Column:
    automaton = ahocorasick.Automaton()
    for term in (*vocabulary.strict, *vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def scan_url(raw_url: str) -> dict:
        padded = f" {unquote(raw_url).lower()} "
        terms = {
            term
            for end_idx, term in (automaton.iter(padded) if len(automaton) else ())
            if not padded[end_idx - len(term)].isalpha()
            and not padded[end_idx + 1].isalpha()
        }
        soft_terms = sorted(terms - vocabulary.strict)
        weight = sum(vocabulary.soft[term] for term in soft_terms)
        return {
            "strict": sorted(terms & vocabulary.strict),
            "soft": soft_terms,
            "weight": weight,
        }

    terms_type = pa.list_(pa.string())
    hits_type = pa.struct(
        {"strict": terms_type, "soft": terms_type, "weight": pa.float64()}
    )

    @arrow_udf(_HITS_SCHEMA)
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            yield pa.array(map(scan_url, urls.to_pylist()), hits_type)

    return find_terms(make_valid_utf8(url))
