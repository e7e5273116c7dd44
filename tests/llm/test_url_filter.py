import pytest

from ratebook.llm.queries import URL_RULES
from ratebook.llm.url_filter import ALLOW, BLOCK, Rule, Vocabulary, classify_urls
from tests.llm.corpus import make_df

# All URLs are synthetic test data.
URL_RULE_CASES = {
    "https://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://a.net": ("a.net", "", None, ALLOW),
    "http://a.net?x=/": ("a.net", "", None, ALLOW),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
    "http://internet/": ("internet", "/", None, ALLOW),
    "http://É.example.com/de/\n1": (
        "É.example.com",
        "/de/\n1",
        "example.com/de/",
        BLOCK,
    ),
    "a://b.org/fr/?u=http://c.net/": ("b.org", "/fr/", "org/fr/", ALLOW),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
    "example.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}
KEYWORD_CASES = {
    "http://my-CASINO.com/": BLOCK,
    "http://a.com/?q=%70orn": BLOCK,
    "http://casino24.com/": BLOCK,
    "http://montecasino.com/": ALLOW,
    "http://essex.com/adulthood": ALLOW,
    "http://cheap-pills.com/": BLOCK,
    "http://pills.com/pills/pills": ALLOW,
    "http://free.com/win": ALLOW,
    "http://a.com/" + "z/" * 200_000 + "xxx": BLOCK,
}


def collect_url_decisions(spark, urls, *args):
    rows = classify_urls(make_df(spark, zip(urls), "url string"), *args).collect()
    return {row.url: row for row in rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = collect_url_decisions(spark, URL_RULE_CASES, URL_RULES)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in rows.items()
    } == URL_RULE_CASES


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    rows = collect_url_decisions(spark, KEYWORD_CASES)
    assert {url: row.verdict for url, row in rows.items()} == KEYWORD_CASES
    assert rows["http://cheap-pills.com/"].soft_terms == ["cheap", "pills"]


def test_uses_first_rule_on_tie_and_accepts_empty_vocabulary(spark):
    rules = [Rule(BLOCK, "a.com"), Rule(ALLOW, "a.com")]
    rows = collect_url_decisions(
        spark, ["x://a.com", "x://porn.com"], rules, Vocabulary(frozenset(), {})
    )
    assert [row.verdict for row in rows.values()] == [BLOCK, ALLOW]


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicate_rows_empty_input_and_column_collisions(spark, count):
    schema = "page_id long, url string, Host int, `a.b` int"
    result = classify_urls(make_df(spark, [(None, "x://a.com/", 7, 8)] * count, schema))
    assert result.columns[:4] == ["page_id", "url", "a.b", "host"]
    assert [tuple(row)[:4] for row in result.collect()] == [
        (None, "x://a.com/", 8, "a.com")
    ] * count
