"""Unit tests for the column functions. The malformed JSON is synthetic test data."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratebook.functions import json_text, prices, values
from ratebook.schemas.table import DECIMAL

POSITIVE_DECIMALS = st.decimals("0.0001", "9999999", places=10)


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def divide_half_up(dividend, divisor):
    with localcontext(prec=80):
        return (dividend / divisor).quantize(Decimal("1e-10"), ROUND_HALF_UP)


def test_only_exact_null_marker_becomes_null(spark):
    expected = {"null": None, "NULL": "NULL", " null": " null", "": "", None: None}
    assert apply_to_texts(spark, values.without_null_marker, expected) == expected


def test_parses_integers(spark):
    expected = {"03": 3, " +7 ": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["1.5", "2147483648", "1e3", "\t1", "1\n", "١٢", "", "- 1", None]
    )
    assert apply_to_texts(spark, values.read_int, expected) == expected


def test_parses_decimals(spark):
    expected = {
        " 3.5 ": Decimal("3.5"),
        "-.5E1": Decimal(-5),
        "1.": Decimal(1),
        "0.00000000005": Decimal("1e-10"),
        "0.000000000049": Decimal(0),
        "99999999999999.9999999999": Decimal("99999999999999.9999999999"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
    }
    expected |= dict.fromkeys(
        ["3,5", "1e14", "1e999999999", "NaN", "Infinity", "1d", ".", "١٢"]
    )
    assert apply_to_texts(spark, values.read_decimal, expected) == expected


def test_parses_booleans(spark):
    expected = dict.fromkeys(["True", "tR", " YES ", "y", "On", "1"], True)
    expected |= dict.fromkeys(["FALSE", "fal", "no", "N", "off", "of", "0"], False)
    expected |= dict.fromkeys(["o", "", "truee", "2", "01", "null", None])
    assert apply_to_texts(spark, values.read_boolean, expected) == expected


def test_parses_dates(spark):
    expected = dict.fromkeys(
        ["2027-09-03", " 9/3/2027 ", "09/03/2027"], date(2027, 9, 3)
    )
    expected |= dict.fromkeys(
        ["2027-02-29", "30/9/2027", "2027", "2027-9-3", "0000-01-01"]
    )
    assert apply_to_texts(spark, values.read_date, expected) == expected


def test_leading_date_ignores_time_and_offset(spark):
    expected = dict.fromkeys(
        ["2024-03-01T23:30:00-05:00", "2024-03-01"], date(2024, 3, 1)
    )
    expected |= dict.fromkeys([" 2024-03-01", "2024-02-30T00:00:00Z", "pending", ""])
    assert apply_to_texts(spark, values.leading_date, expected) == expected


def test_timestamps_are_independent_of_session_timezone(spark):
    new_york_dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    literal = values.time_literal(new_york_dst_gap_ts)
    row = spark.range(1).select(literal, values.epoch_microseconds(literal)).first()
    assert tuple(row) == (new_york_dst_gap_ts, 1_741_487_400_000_001)
    with pytest.raises(ValueError, match="without a zone"):
        values.time_literal(datetime.now(timezone.utc))


def test_detects_malformed_json(spark):
    expected = dict.fromkeys(
        ["[]", " null ", "7", '{"a": 1, "a": 2}', '""', None], False
    )
    expected |= dict.fromkeys(
        ["", "NULL", "[1] x", "[1]}", "[1,]", "['a']", "NaN", "{"], True
    )
    assert apply_to_texts(spark, json_text.is_malformed, expected) == expected


def test_parse_json_objects_preserves_positions_in_mixed_type_arrays(spark):
    expected = {
        '[{"n": "a"}, {"N": "b"}, {"n": {"z": 1, "a": [true]}}]': [
            "a",
            None,
            '{"z":1,"a":[true]}',
        ],
        '[1, {"n": "a"}, "{\\"n\\": \\"b\\"}", [{"n": "c"}], null]': [
            None,
            "a",
            None,
            None,
            None,
        ],
        "[]": [],
    }
    expected |= dict.fromkeys(
        ['{"n": "a"}', '[{"n": "a"}', '[1, {"n": "a"}] x', "null", None]
    )
    parsed = apply_to_texts(
        spark,
        lambda text: json_text.parse_json_objects(text, "n string")["n"],
        expected,
    )
    assert parsed == expected


def test_parse_json_objects_handles_long_string_in_mixed_type_array(spark):
    text = '[1, {"n": "' + '\\"x' * 200_000 + '"}]'
    parsed = apply_to_texts(
        spark, lambda text: json_text.parse_json_objects(text, "n string")["n"], [text]
    )
    assert parsed[text] == [None, '"x' * 200_000]


def test_extracts_string_from_single_element_array(spark):
    expected = {
        '["east"]': "east",
        ' [ "\\u00e9" ] ': "é",
        '["null"]': "null",
        '[""]': "",
    }
    expected |= dict.fromkeys(
        ["[]", '["a","b"]', "[1]", "[null]", '"a"', "east", '["a"]]']
    )
    expected |= dict.fromkeys(['["a\tb"]', '["a"]\nx', '[["a"]]', None])
    assert apply_to_texts(spark, json_text.only_string, expected) == expected


def test_token_count(spark):
    expected = {
        "D2": 1,
        "": 1,
        "D2 \t v3": 2,
        "D2 v3 ": 3,
        " ": 2,
        "D2 v3": 1,
        None: None,
    }
    assert apply_to_texts(spark, prices.token_count, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.tuples(POSITIVE_DECIMALS, POSITIVE_DECIMALS), min_size=20, max_size=50)
)
@example(
    [
        (Decimal("0.00001"), Decimal("200000.0001")),
        (Decimal("0.000000438"), Decimal(8760)),
    ]
)
def test_decimal_division_rounds_half_up_at_full_scale(spark, pairs):
    price, units = col("price"), col("units")
    df = spark.createDataFrame(pairs, f"price {DECIMAL}, units {DECIMAL}")
    quotients = df.select(
        prices.price_per_unit(price, units), prices.amortize(-price, 1)
    )
    expected = [(divide_half_up(p, u), divide_half_up(-p, 8760)) for p, u in pairs]
    assert list(map(tuple, quotients.collect())) == expected
