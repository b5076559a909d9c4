"""Which stored table versions an operator may delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def old_versions(versions: DataFrame, keep: int = 3) -> DataFrame:
    """Complete, still stored versions that ``keep`` or more newer ones of their table follow.

    ``versions`` is a version log (version_id, table_name, committed_at,
    removed_at, size_bytes).  Versions not committed may still be written, so
    they are neither listed nor counted.  Nothing is deleted.
    """
    if keep < 1:
        raise ValueError("at least one version of every table must stay")
    newest = Window.partitionBy("table_name").orderBy(F.desc("committed_at"), F.desc("version_id"))
    stored = versions.where("committed_at IS NOT NULL AND removed_at IS NULL")
    ranked = stored.withColumn("newer_versions", F.row_number().over(newest).cast("long") - 1)
    return ranked.where(F.col("newer_versions") >= keep).select(
        "version_id", "table_name", "committed_at", "size_bytes", "newer_versions"
    )
