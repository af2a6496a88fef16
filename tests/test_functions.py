"""Tests for scalar SQL expressions, using synthetic and deliberately malformed strings."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from batchgate.functions import parsing, text
from batchgate.functions.csv import count_fields, unquote_field, split_line
from batchgate.functions.sql import literal, quote
from tests.support import table


def evaluate_sql_expr(spark, sql, inputs):
    return [
        row[0]
        for row in table(spark, "x string", [(value,) for value in inputs])
        .selectExpr(sql)
        .collect()
    ]


@pytest.mark.parametrize(
    ("sql", "cases"),
    [
        (
            parsing.parse_integer("x"),
            {" 12 ": 12, "+6": 6, "007": 7, "-2147483648": -(2**31)}
            | dict.fromkeys(
                [
                    "2147483648",
                    "1.5",
                    "1.",
                    "1e2",
                    "",
                    " ",
                    "\t1",
                    "1\n",
                    "١",
                    "- 1",
                    None,
                ]
            ),
        ),
        (
            parsing.parse_decimal("x", 12, 2),
            {
                "1.005": Decimal("1.01"),
                "-0.005": Decimal("-0.01"),
                " 1.2e2": 120,
                ".5": Decimal("0.5"),
                "1.": 1,
            }
            | {
                "0e100": 0,
                "1e-999999999": 0,
                "5e-3": Decimal("0.01"),
                "9999999999.994": Decimal("9999999999.99"),
            }
            | dict.fromkeys(
                [
                    "9999999999.995",
                    "1e999999999",
                    "1,204.80",
                    "$1",
                    "NaN",
                    "1d",
                    "١",
                    ".",
                    "e1",
                    None,
                ]
            ),
        ),
        (
            parsing.parse_date("x"),
            {
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
                "2020-02-29": date(2020, 2, 29),
            }
            | dict.fromkeys(
                [
                    "0000-01-01",
                    "2022-02-29",
                    "2022-13-45",
                    "2022-1-1",
                    "2022-01-01 ",
                    "2022",
                    None,
                ]
            ),
        ),
        (
            parsing.us_date_to_iso("x"),
            {"13/45/2020": "2020-13-45", "1/2/2020": "1/2/2020", None: None},
        ),
        (
            text.full_match("x", "a|ab"),
            {"a": True, "ab": True, "abc": False, "a\n": False, None: None},
        ),
        (
            text.first_match("x", "[0-9]{5}"),
            {"70123a": "70123", "1234567": "12345", "503": "", None: None},
        ),
        (text.normalize_text("x"), {"  CAFÉ   du\tNord ": "café du\tnord"}),
        (count_fields("x"), {"": 1, 'a,"b,c",d': 3, 'a,"b,c': 2, '"",""""",': 2}),
    ],
    ids=[
        "integer",
        "decimal",
        "date",
        "us date",
        "full match",
        "first match",
        "normal form",
        "field count",
    ],
)
def test_conversions(spark, sql, cases):
    assert dict(zip(cases, evaluate_sql_expr(spark, sql, cases))) == cases


def test_split_line_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [*buffer.getvalue().splitlines(), 'a,"cut, off', 'a,"']
    expected = [[value or None for value in record] for record in records] + [
        ["a", "cut, off"],
        ["a", None],
    ]
    assert (
        evaluate_sql_expr(
            spark, f"transform({split_line('x')}, f -> {unquote_field('f')})", lines
        )
        == expected
    )


def test_literals_and_identifiers_escape_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "\\${x}",
        "a\nb",
        "\\u0041",
        "%_",
        "",
    ]
    values += [2**40, 0.1, -1e-300, True]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert (
        spark.range(1).toDF("a.b `c` (d)").selectExpr(quote("a.b `c` (d)")).first()[0]
        == 0
    )
