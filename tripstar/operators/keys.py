"""Surrogate keys, size-checked broadcasts and insert-if-absent loads.

Key strategies, chosen so that no key ever needs a global sort of trips:

* small dimensions (code lists, zones) number their rows with a plain
  ``row_number`` once their size is checked;
* the hourly calendar's key is the hour's position after the first hour,
  so facts compute it arithmetically instead of joining;
* the observed-time dimension keys each timestamp by its wall-clock epoch
  microseconds, which is unique, stable across reruns and computable in
  the fact without a join;
* trips keep the load key assigned at ingest (file offset plus row
  position), which is unique across all loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 500_000


def bounded_broadcast(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is known to be within ``limit``.

    ``rows`` is a count known without running a job (a generated calendar,
    a literal code list).  Without it the table is left to the planner,
    which broadcasts a side only when its statistics put it under
    ``spark.sql.autoBroadcastJoinThreshold``, and to adaptive execution,
    which re-checks the real size at runtime; larger sides are shuffled.
    """
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def number_rows(df: DataFrame, key_column: str, order: list[str], start: int = 1) -> DataFrame:
    """Add consecutive keys from ``start`` in ``order``; for small tables only."""
    window = Window.orderBy(*order)
    return df.withColumn(key_column, (F.row_number().over(window) + F.lit(start - 1)).cast("long"))


def insert_if_absent(
    existing: DataFrame | None,
    incoming: DataFrame,
    natural_key: str,
    key_column: str,
    order: list[str] | None = None,
) -> DataFrame:
    """The dimension after adding incoming rows whose natural key is new.

    Existing rows and keys never change.  New natural keys (deduplicated,
    first by ``order``) get keys above the current largest, in natural-key
    order.  Loading the same rows again adds nothing.
    """
    order = order or [natural_key]
    first = Window.partitionBy(natural_key).orderBy(*[F.col(c) for c in order])
    fresh = (
        incoming.where(F.col(natural_key).isNotNull())
        .withColumn("__first", F.row_number().over(first))
        .where("__first = 1")
        .drop("__first", key_column)
    )
    if existing is None:
        return number_rows(fresh, key_column, [natural_key]).select(key_column, *fresh.columns)
    fresh = fresh.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.max(key_column)).first()[0] or 0
    added = number_rows(fresh, key_column, [natural_key], start=top + 1)
    return existing.unionByName(added.select(*existing.columns))


def assign_dense_keys(df: DataFrame, order: list[str], key_column: str, start: int = 1) -> DataFrame:
    """Consecutive keys from ``start`` in ``order``, computed without one task.

    The rows are range-partitioned and sorted by ``order`` (Spark samples the
    boundaries, so partitions stay balanced), and the sorted result is
    checkpointed to the session's checkpoint folder so its partitions cannot
    change between the two passes.  One small aggregate counts the rows of
    each partition; a partition's keys start after the rows of the
    partitions before it, and a row's key adds its position within the
    partition (the low bits of ``monotonically_increasing_id``).  ``order``
    should identify rows uniquely for the keys to be reproducible.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        raise RuntimeError("assign_dense_keys needs spark.checkpoint.dir (SparkContext.setCheckpointDir)")
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    keyed = sorted_rows.join(F.broadcast(offsets), "__part")
    return keyed.withColumn(
        key_column, (F.lit(start) + F.col("__offset") + F.col("__pos")).cast("long")
    ).drop("__part", "__pos", "__offset")
