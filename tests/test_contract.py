"""Tests for row contracts, using synthetic rows."""

from decimal import Decimal

import pytest

from batchgate import Field, MissingColumns, RowContract
from tests.support import get_physical_plan, rows, table

CONTRACT = RowContract(
    (
        Field("a.b"),
        Field("Count (n)", "int", nullable=True),
        Field("price", "decimal(4,2)", header="Price/Unit"),
    )
)


@pytest.fixture
def raw(spark):
    data = [
        ("x", " 7", "1.005", 1),
        ("", None, "2", 2),
        (None, "n/a", "100", 3),
        ("x", "", None, 4),
    ]
    return table(
        spark, "`a.b` string, `Count (n)` string, price string, other int", data
    )


def test_splits_input_into_valid_and_invalid_rows(raw):
    expected_valid = [("", None, Decimal("2.00"), 2), ("x", 7, Decimal("1.01"), 1)]
    expected_invalid = [
        (None, "n/a", "100", 3, ["a.b:null", "Count (n):type", "price:type"]),
        ("x", "", None, 4, ["Count (n):type", "price:null"]),
    ]
    validated_df = CONTRACT.judge(raw)
    for valid_df, invalid_df in [
        (CONTRACT.valid_rows(raw), CONTRACT.invalid_rows(raw)),
        (CONTRACT.passed(validated_df), CONTRACT.rejected(validated_df)),
    ]:
        assert sorted(map(tuple, valid_df.collect())) == expected_valid
        assert [
            tuple(row) for row in invalid_df.orderBy("other").collect()
        ] == expected_invalid


def test_row_with_multiple_violations_counts_as_one_invalid_row(raw):
    counts_df = CONTRACT.count_rejects(raw)
    assert set(rows(counts_df, "n_invalid", "n_rows")) == {(2, 4)}
    assert sum(row.n_rejected for row in counts_df.collect()) == 5


def test_sample_size_does_not_limit_invalid_count(raw):
    assert rows(CONTRACT.sample_invalid(raw, size=1), "sample_no", "n_invalid") == [
        (1, 2)
    ]


def test_missing_column_raises_before_reading_rows(raw):
    with pytest.raises(MissingColumns, match="price"):
        CONTRACT.valid_rows(raw.drop("price"))
    with pytest.raises(MissingColumns, match="Price/Unit"):
        CONTRACT.from_headers(raw)


def test_rejects_unknown_types_and_fields():
    with pytest.raises(ValueError, match="float"):
        Field("x", "float")
    with pytest.raises(MissingColumns):
        CONTRACT.allowing_null("nothing")


def test_validation_does_not_shuffle(raw):
    assert "Exchange" not in get_physical_plan(CONTRACT.valid_rows(raw))
