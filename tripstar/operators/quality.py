"""Data-quality checks that stand in for database constraints.

Spark's Parquet tables enforce no primary, unique, not-null or foreign key,
so the loads check them as data: every check returns violation counts as a
DataFrame, and ``require_no_violations`` stops a load before it writes.
All checks of one kind are unioned into one plan, so they run as one job.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.time import epoch_micros
from tripstar.operators.keys import bounded_broadcast


class QualityCheckFailed(RuntimeError):
    pass


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_value(df: DataFrame, key: str) -> tuple[Column, Column]:
    """A key as (number, text): integral and timestamp keys as a long, others as text."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(key).cast("long"), F.lit(None).cast("string")
    if isinstance(dtype, T.TimestampNTZType):
        return epoch_micros(key), F.lit(None).cast("string")
    return F.lit(None).cast("long"), F.col(key).cast("string")


def unique_key_violations(checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table, key column): distinct values occurring more than once.

    ``checks`` lists (table_name, table, key_column).  All keys are stacked
    into one (table, column, value) frame and counted in a single
    aggregation, so any number of checks costs one shuffle.  Integral and
    timestamp keys are compared as longs, other keys as text.  Null values
    are not counted.  Every check gets a row, 0 when its key is unique.
    """
    spark = checks[0][1].sparkSession
    frames = []
    for table, df, key in checks:
        number, text = _key_value(df, key)
        frames.append(
            df.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      number.alias("value_number"), text.alias("value_text"))
            .where(F.col("value_number").isNotNull() | F.col("value_text").isNotNull())
        )
    repeated = (
        _union(frames)
        .groupBy("table_name", "key_column", "value_number", "value_text").count().where(F.col("count") > 1)
        .groupBy("table_name", "key_column").agg(F.count(F.lit(1)).alias("n"))
    )
    names = spark.createDataFrame([(table, key) for table, _, key in checks], "table_name string, key_column string")
    # ``repeated`` has at most one row per check, so broadcasting it is bounded.
    return names.join(F.broadcast(repeated), ["table_name", "key_column"], "left").select(
        "table_name", "key_column", F.coalesce("n", F.lit(0)).cast("long").alias("violations")
    )


def not_null_violations(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per (table, column): rows where the column is null.  One scan per table."""
    frames = []
    for table_name, df, columns in checks:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns]
                )
            ).alias("s")
        )
        frames.append(
            stacked.select(F.lit(table_name).alias("table_name"), "s.column_name", "s.null_rows")
        )
    return _union(frames)


def count_nulls(df: DataFrame, columns: list[str]) -> tuple[DataFrame, Observation]:
    """``df``, and the nulls that its first use meets in each column; so a load checks a table while writing it."""
    nulls = Observation()
    return df.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), nulls


def require_no_nulls(counted: dict[str, Observation]) -> None:
    """Raise ``QualityCheckFailed`` if a table that was written after ``count_nulls`` has nulls.

    A part that is written again after a failure can count twice, so only zero is exact.
    """
    bad = {f"{table}.{column}": n for table, nulls in counted.items() for column, n in _observed(nulls).items() if n}
    if bad:
        raise QualityCheckFailed(f"required columns: {bad}")


def _observed(metrics: Observation) -> dict[str, int]:
    """What was observed; nothing if Spark saw that there are no rows and left the observing step out."""
    try:
        return metrics.get
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception):
            raise
        return {}


def foreign_key_violations(fact: DataFrame, references: list[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Per fact key column: non-null keys absent from the referenced dimension.

    ``references`` lists (fact column, dimension, dimension key, small).
    Keys into small dimensions are tested in one scan of the fact with
    broadcast lookups; keys into large dimensions use a distinct-key
    anti join.
    """
    small = [(c, d, k) for c, d, k, is_small in references if is_small]
    large = [(c, d, k) for c, d, k, is_small in references if not is_small]
    frames = []
    if small:
        flagged = fact.select(*[c for c, _, _ in small])
        for column, dim, key in small:
            lookup = bounded_broadcast(
                dim.select(F.col(key).alias(f"__ref_{column}"), F.lit(True).alias(f"__hit_{column}")).distinct()
            )
            flagged = flagged.join(lookup, flagged[column] == lookup[f"__ref_{column}"], "left")
        counts = flagged.agg(
            *[
                F.count_if(F.col(c).isNotNull() & F.col(f"__hit_{c}").isNull()).cast("long").alias(c)
                for c, _, _ in small
            ]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("violations")) for c, _, _ in small])
                ).alias("s")
            ).select("s.key_column", "s.violations")
        )
    for column, dim, key in large:
        keys = fact.select(F.col(column).alias("__k")).where("__k IS NOT NULL")
        per_key = keys.groupBy("__k").agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(dim.select(F.col(key).alias("__k")), "__k", "left_anti")
        frames.append(
            missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(column).alias("key_column"), "violations"
            )
        )
    return _union(frames)


def require_no_violations(report: DataFrame, count_column: str, what: str) -> DataFrame:
    """Raise ``QualityCheckFailed`` if any count is above zero; else return the report.

    The report is a handful of rows, so it is collected to decide.
    """
    rows = report.collect()
    bad = [r.asDict() for r in rows if (r[count_column] or 0) > 0]
    if bad:
        raise QualityCheckFailed(f"{what}: {bad}")
    return report.sparkSession.createDataFrame(rows, report.schema)
