"""Tests for column profiling and constraint suggestions, using synthetic data."""

import pytest

from batchgate import full_profile, suggest_constraints, verify
from batchgate.operators.keys import find_near_keys
from batchgate.operators.outliers import compute_clipped_ranges
from batchgate.operators.suggestions import to_check
from batchgate.runtime.workspace import materialize
from tests.support import get_physical_plan, rows, table


@pytest.fixture
def mixed(spark):
    return spark.range(200).selectExpr(
        "id",
        "string(id % 2 = 0) AS flag",
        "if(id % 4 = 0, NULL, concat('0', id)) AS digits",
        "concat(id - 5, '.5') AS fraction",
        r"element_at(array('it\'s', '$' || '{x}', 'a\\b', ''), int(id % 4) + 1) AS `odd.name`",
        "if(id = 0, double('NaN'), id % 3 / 10) AS ratio",
        "date_add(DATE '2022-01-01', int(id % 2)) AS day",
        "array(id) AS nested",
        "string(NULL) AS nothing",
    )


def test_profile_handles_each_data_type(mixed):
    profiles = {row.field_name: row for row in full_profile(mixed).collect()}
    assert {
        name: row.inferred_type
        for name, row in profiles.items()
        if row.data_type == "string"
    } == {
        "flag": "Boolean",
        "digits": "Integral",
        "fraction": "Fractional",
        "odd.name": "String",
        "nothing": "Unknown",
    }
    assert (
        profiles["digits"].completeness,
        profiles["digits"].minimum,
        profiles["ratio"].maximum,
    ) == (0.75, 1, 0.2)
    assert [tuple(entry) for entry in profiles["flag"].histogram] == [
        ("false", 100, 0.5),
        ("true", 100, 0.5),
    ]
    assert [tuple(entry) for entry in profiles["nothing"].histogram] == [
        (None, 200, 1.0)
    ]
    assert profiles["id"].histogram is None and profiles["day"].mean is None


def test_suggested_constraints_pass_on_source_data_and_fail_on_invalid_data(mixed):
    suggestions_df = suggest_constraints(mixed)
    rules = set(rows(suggestions_df, "field_name", "rule_name"))
    assert {rule for field, rule in rules if field == "digits"} == {
        "completeness_bound",
        "type",
        "non_negative",
    }
    assert {rule for field, rule in rules if field == "id"} == {
        "complete",
        "unique",
        "non_negative",
    }
    assert ("fraction", "non_negative") not in rules and (
        "odd.name",
        "value_set",
    ) in rules

    check = to_check(suggestions_df)
    assert set(rows(verify(mixed, [check]).results(), "status")) == {("Success",)}
    invalid_df = mixed.selectExpr(
        "* EXCEPT (flag)", "if(id = 3, 'maybe', flag) AS flag"
    )
    failures_df = verify(invalid_df, [check]).results().filter("status = 'Failure'")
    assert rows(failures_df, "field_name", "rule_kind") == [
        ("flag", "type"),
        ("flag", "value_set"),
    ]


def test_suggestions_scan_twice_and_shuffle_value_counts_once(
    spark, tmp_path, monkeypatch
):
    path, plans = str(tmp_path / "rows"), []
    spark.range(300).selectExpr(
        "string(id) AS key", "string(id % 3) AS kind"
    ).write.parquet(path)

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "batchgate.operators.suggestions.materialize", capture_plan_and_materialize
    )
    suggestions_df = suggest_constraints(spark.read.parquet(path))
    plan_lines = "\n".join(plans).splitlines()
    assert sum("FileScan" in line for line in plan_lines) == 2
    assert (
        sum(
            "Exchange hashpartitioning" in line and "field_value" in line
            for line in plan_lines
        )
        == 1
    )
    assert "FileScan" not in get_physical_plan(suggestions_df)
    assert {("key", "unique"), ("kind", "value_set")} <= set(
        rows(suggestions_df, "field_name", "rule_name")
    )


def test_near_keys_are_minimal_and_treat_null_as_a_value(spark):
    df = spark.range(1000).selectExpr(
        "nullif(id % 10, 0) AS a",
        "id DIV 10 % 10 AS b",
        "id DIV 100 AS c",
        "least(id, 899) AS d",
        "id DIV 10 AS e",
    )
    near_keys_df = find_near_keys(df.union(df), df.columns, min_share=0.9, max_fields=3)
    expected = [("a,b,c", 1000, True), ("a,e", 1000, True), ("d", 900, False)]
    assert rows(near_keys_df, "field_names", "n_distinct", "is_key") == expected


def test_clipping_bound_is_inclusive(spark):
    records = (
        [("on", 0.1)] * 9
        + [("on", 77.77)]
        + [("beyond", 0.1)] * 10
        + [("beyond", 77.77)]
    )
    amounts_df = table(spark, "g string, x double", records).selectExpr(
        "g", "cast(x AS decimal(12,2)) AS x"
    )
    assert rows(
        compute_clipped_ranges(amounts_df, "x", ["g"]), "g", "n_kept", "n_passes"
    ) == [("beyond", 10, 1), ("on", 10, 0)]
