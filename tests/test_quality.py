"""Quality checks find planted violations and stop loads."""

from __future__ import annotations

import pytest

from tripstar.operators import quality


def test_unique_key_violations_count_repeated_values(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "c"), (3, "c")], "sk long, code string")
    report = {(r.table_name, r.key_column): r.violations
              for r in quality.unique_key_violations([("d", dim, "sk"), ("d", dim, "code")]).collect()}
    assert report == {("d", "sk"): 2, ("d", "code"): 1}


def test_not_null_violations_count_nulls_per_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, 4)], "a long, b long")
    report = {r.column_name: r.null_rows for r in quality.not_null_violations([("t", df, ["a", "b"])]).collect()}
    assert report == {"a": 1, "b": 2}


def test_foreign_key_violations_ignore_nulls(spark):
    fact = spark.createDataFrame([(1, 10), (2, 11), (None, 12), (9, 99)], "small_sk long, big_sk long")
    small = spark.createDataFrame([(1,), (2,)], "sk long")
    big = spark.createDataFrame([(10,), (11,), (12,)], "sk long")
    report = {r.key_column: r.violations for r in quality.foreign_key_violations(
        fact, [("small_sk", small, "sk", True), ("big_sk", big, "sk", False)]).collect()}
    assert report == {"small_sk": 1, "big_sk": 1}


def test_require_no_violations_raises_on_any_count(spark):
    ok = spark.createDataFrame([("a", 0)], "k string, violations long")
    bad = spark.createDataFrame([("a", 0), ("b", 2)], "k string, violations long")
    assert quality.require_no_violations(ok, "violations", "keys").count() == 1
    with pytest.raises(quality.QualityCheckFailed, match="b"):
        quality.require_no_violations(bad, "violations", "keys")
