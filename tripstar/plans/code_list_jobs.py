"""Maintenance of the four code dimensions from delivered code-list entries.

The maintained lists live in the ``codes`` layer of the input folder's
``TableStore``.  They start from the fixed lists and only ever gain codes:
a delivered code already present, from the start or an earlier delivery,
changes nothing, so applying the same deliveries again is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.dimensions import (
    CODE_DIMENSIONS,
    code_dimensions,
    code_list_rows,
    dimensions_from_code_rows,
    merge_code_entries,
)
from tripstar.sources.tables import TableStore, TripSources

LAYER = "codes"


def current_code_dimensions(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """The stored code dimensions, or the fixed starting lists if none are stored."""
    start = code_dimensions(spark)
    return {
        d.table: store.read(f"{LAYER}/{d.table}") if store.exists(f"{LAYER}/{d.table}") else start[d.table]
        for d in CODE_DIMENSIONS
    }


def apply_code_list_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered entries into the code dimensions, append-only; return every row.

    Each dimension's new version holds its old rows unchanged plus the new
    codes.  Output columns: dimension, sk, code, description.
    """
    store = TableStore.for_source(spark, source_dir)
    entries = TripSources(spark, source_dir).code_entries()
    current = code_list_rows(current_code_dimensions(spark, store))
    merged = merge_code_entries(current, entries)
    written = {
        table: store.replace(f"{LAYER}/{table}", dim)
        for table, dim in dimensions_from_code_rows(merged).items()
    }
    return code_list_rows(written).orderBy("dimension", F.col("sk"))


__all__ = ["apply_code_list_changes"]
