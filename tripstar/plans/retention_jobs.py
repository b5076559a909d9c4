"""Listing table versions that are no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.retention import old_versions
from tripstar.sources.tables import TableStore, TripSources


def snapshot_retention(spark: SparkSession, source_dir: str, keep: int = 3) -> DataFrame:
    """Stored versions older than the newest ``keep`` of each table, from the version log."""
    return old_versions(spark.read.parquet(TripSources(spark, source_dir).path("table_versions")), keep)


def own_snapshot_retention(spark: SparkSession, source_dir: str, keep: int = 3) -> DataFrame:
    """The same listing for the versions that this folder's own warehouse has stored."""
    return old_versions(TableStore.for_source(spark, source_dir).versions(), keep)


__all__ = ["snapshot_retention", "own_snapshot_retention"]
