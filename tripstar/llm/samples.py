"""Bounded samples of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` rows of each label that isn't null, the same ones every time.

    The rows with the smallest hash of their key are taken.  Counts per label tell
    below which hash they lie, so only about twice as many keys are ranked as are
    taken, however large the table is.  The rows are then picked by a broadcast of
    the chosen keys, and rows that share a key give one.
    """
    chosen = docs.select(F.col(key).alias("chosen"), F.col(label).alias("chosen_label"))
    chosen = chosen.where("chosen IS NOT NULL AND chosen_label IS NOT NULL")
    counts = chosen.groupBy("chosen_label").agg(F.count("*").alias("n"))
    place = F.expr(f"shiftrightunsigned(xxhash64(chosen), 11) * {2.0**-53!r}D")
    near = chosen.withColumn("place", place).join(F.broadcast(counts), "chosen_label")
    near = near.where(F.col("place") * F.col("n") <= 2 * rows_per_label + 50)
    order = Window.partitionBy("chosen_label").orderBy("place", "chosen")
    chosen = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_label)
    rows = docs.join(F.broadcast(chosen.select("chosen").distinct()), F.col(key) == F.col("chosen"), "left_semi")
    return rows.groupBy(F.col(key).alias("chosen")).agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
