"""How differently the columns of two sets of trips are distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drift(base: DataFrame, files: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Per file and column, the largest gap between the two cumulative distributions (0 to 1).

    That is the greatest difference, over all values v, between the shares of rows with a
    value up to v.  Null is the lowest value, texts go by code point.  All columns are
    counted in one scan of each table, and equal values are added up before the shuffle,
    so what is sorted is each column's distinct values.  Files without rows, and all
    files if ``base`` is empty, have no result.
    """
    types = dict(base.dtypes)

    def value(name: str) -> Column:
        text = types[name] == "string"
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.lit(None) if text else F.col(name)).cast("double").alias("number"),
            (F.col(name) if text else F.lit(None)).cast("string").alias("text"),
        )

    def values(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(F.lit(side).alias("side"), F.inline(F.array(*map(value, columns))))

    names = dict(enumerate(files, 1))
    sides = values(base, 0)
    for side, name in names.items():
        sides = sides.unionByName(values(files[name], side))
    counts = sides.groupBy("column_name", "number", "text").agg(
        *[F.count_if(F.col("side") == side).alias(f"n{side}") for side in (0, *names)]
    )
    up_to = Window.partitionBy("column_name").orderBy("number", "text")
    whole = Window.partitionBy("column_name")
    shares = [F.try_divide(F.sum(f"n{side}").over(up_to), F.sum(f"n{side}").over(whole)).alias(f"share{side}") for side in (0, *names)]
    gaps = counts.select("column_name", *shares).groupBy("column_name").agg(
        *[F.max(F.abs(F.col(f"share{side}") - F.col("share0"))).alias(f"gap{side}") for side in names]
    )
    cells = [F.struct(F.lit(name).alias("source_file"), F.col(f"gap{side}").alias("drift")) for side, name in names.items()]
    found = gaps.select("column_name", F.inline(F.array(*cells))).where("drift IS NOT NULL")
    return found.select("source_file", "column_name", "drift")
