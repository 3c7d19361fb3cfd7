"""Tests for column expressions, and for CSV parsing against a character-by-character reference parser."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from stallwise.functions.csv import field_value_sql, safe_record_pattern, split_record
from stallwise.functions.literals import sql_literal
from stallwise.functions.numbers import (
    MONEY,
    add_money,
    great_circle_km,
    multiply_money,
    safe_divide,
    relative_difference,
)
from stallwise.functions.text import WORD_SEPARATORS, capitalise_words, composite_key
from stallwise.operators.frames import literal_frame


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in literal_frame(spark, rows, schema).select(expression).collect()
    ]


def parse_slowly(record):
    """Parse a CSV record into fields, mapping empty fields to None. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else [field or None for field in fields]


def parse_with_spark(spark, records):
    split_df = literal_frame(spark, zip(records), "text string").select(
        split_record("text").alias("f")
    )
    return [
        fields
        for (fields,) in split_df.selectExpr(
            f"transform(f, x -> {field_value_sql('x', 'string')})"
        ).collect()
    ]


def test_capitalises_after_separators_but_not_apostrophes_or_digits(spark):
    cities = {
        "sao paulo": "Sao Paulo",
        "VORA-LIM d'ura": "Vora-Lim D'ura",
        "são josé/évora": "São José/Évora",
        "e\N{COMBINING ACUTE ACCENT}vora 2a": "E\N{COMBINING ACUTE ACCENT}vora 2a",
        "  a\tb_c(d)e\\f--": "  A\tB_C(D)E\\F--",
        "a\N{NO-BREAK SPACE}b=c": "A\N{NO-BREAK SPACE}b=c",
        "": "",
        None: None,
    }
    assert evaluate(
        spark, capitalise_words("city"), "city string", zip(cities)
    ) == list(cities.values())


def test_capitalises_latin_characters_consistently_in_any_position(spark):
    chars = [chr(code) for code in range(ord(" "), 0x130)]
    cities = [
        city
        for char in chars
        for city in (f"{char}A", f"a{char}b {char}", f"A'{char} 2{char}")
    ]
    word_start = re.compile(rf"(?:\A|(?<=[\s{re.escape(WORD_SEPARATORS)}])).", re.ASCII)
    expected = [
        word_start.sub(lambda match: match[0].upper(), city.lower()) for city in cities
    ]
    assert (
        evaluate(spark, capitalise_words("city"), "city string", zip(cities))
        == expected
    )


def test_composite_key_is_null_if_any_part_is_null(spark):
    rows = [("o", 12), ("o", None), (None, 1)]
    assert evaluate(
        spark, composite_key("id", "number"), "id string, number bigint", rows
    ) == ["o-12", None, None]


def test_add_money_preserves_precision_and_scale(spark):
    large_amount = Decimal("9" * 29)
    rows = [
        (Decimal("0.000000001"), Decimal("1.000000002")),
        (large_amount, Decimal(0)),
        (None, Decimal(1)),
    ]
    assert evaluate(spark, add_money("a", "b"), f"a {MONEY}, b {MONEY}", rows) == [
        Decimal("1.000000003"),
        large_amount,
        None,
    ]


def test_multiply_money_preserves_precision_and_scale(spark):
    large_amount = Decimal("9" * 29)
    rows = [
        (Decimal("1.000000001"), -(10**11) - 1),
        (Decimal(f"-{10**20}.000000001"), 3),
        (large_amount, 1),
        (None, 2),
    ]
    products = evaluate(spark, multiply_money("a", "n"), f"a {MONEY}, n bigint", rows)
    assert products == [
        Decimal("-100000000101.000000001"),
        Decimal(f"-{3 * 10**20}.000000003"),
        large_amount,
        None,
    ]


def test_division_by_zero_returns_null(spark):
    rows = [
        (3.0, 2.0),
        (1.0, 0.0),
        (None, 1.0),
        (0.1 + 0.2, 0.3),
        (1e-9, 5e-10),
        (1.0, 0.1 + 0.2 - 0.3),
    ]
    assert evaluate(spark, safe_divide("a", "b"), "a double, b double", rows[:3]) == [
        1.5,
        None,
        None,
    ]
    assert evaluate(
        spark, relative_difference("a", "b"), "a double, b double", rows
    ) == [0.5, None, None, 0.0, 1.0, None]


def test_great_circle_distances(spark):
    rows = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 90.0, 0.0),
        (30.0, -170.0, -30.0, 10.0),
        (None, 0.0, 0.0, 0.0),
    ]
    distances = evaluate(
        spark, great_circle_km(*"abcd"), "a double, b double, c double, d double", rows
    )
    assert distances == [
        0.0,
        pytest.approx(10_007.543),
        pytest.approx(20_015.087),
        None,
    ]


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\' and a \\"
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text


def test_split_record_matches_reference_parser_on_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n\r', repeat=length)
    ]
    assert parse_with_spark(spark, records) == list(map(parse_slowly, records))


def test_long_field_is_not_truncated(spark):
    text = 'say "hi",\r\n\\ ' * 50_000
    assert parse_with_spark(spark, ['a,"' + text.replace('"', '""') + '",']) == [
        ["a", text, None]
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            {"007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "+1", " 1", "1\n", "１"],
        ),
        (
            MONEY,
            {"-1.50": Decimal("-1.5"), "1.0000000010": Decimal("1.000000001")},
            ["12,50", ".5", "1e3", "9" * 30],
        ),
        (MONEY, {"9" * 29: Decimal("9" * 29)}, ["1.0000000001", "1.", "$1"]),
        (
            "double",
            {"-23.5": -23.5, "191": 191.0},
            ["NaN", "Infinity", "1d", "9" * 400],
        ),
        (
            "timestamp_ntz",
            {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)},
            [
                "2017-02-29 10:00:00",
                "2017-01-01 24:00:00",
                "2017-01-01",
                "2017-1-1 10:00:00",
                "2017-01-01T10:00:00",
            ],
        ),
    ],
)
def test_strict_cast_parses_valid_fields_and_nulls_invalid_fields(
    spark, data_type, good, bad
):
    values = evaluate(
        spark,
        F.expr(field_value_sql("field", data_type)),
        "field string",
        zip([*good, *bad, ""]),
    )
    assert values == [*good.values(), *[None] * (len(bad) + 1)]


@pytest.mark.parametrize("data_type", ["bigint", MONEY, "double", "timestamp_ntz"])
def test_safe_record_pattern_matches_most_valid_fields_and_no_invalid_fields(
    spark, data_type
):
    digits = [
        "",
        *("9" * length for length in (1, 2, 9, 10, 17, 18, 19, 29, 30, 300, 309)),
    ]
    numbers = [
        "".join(parts)
        for parts in product(("", "-", "+"), digits, ("", ".", "e"), digits)
    ]
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in ("0000", 2016, 2017)
        for month in range(14)
        for day in range(33)
    ]
    timestamps = [
        f"{day} {time}"
        for day in days
        for time in ("00:00:00", "23:59:59", "24:00:00", "10:60:00", "10:00:60")
    ]
    fields_df = literal_frame(
        spark, zip(set(numbers + timestamps) - {""}), "field string"
    )
    results_df = fields_df.select(
        F.expr(field_value_sql("field", data_type)).isNotNull().alias("good"),
        F.expr("""field || ',"' || field || '"'""")
        .rlike(safe_record_pattern([data_type] * 2))
        .alias("cleared"),
    )
    counts = Counter(map(tuple, results_df.collect()))
    assert counts[False, True] == 0 and counts[True, True] > 10 * counts[True, False]
