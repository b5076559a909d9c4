"""File exports: the served daily CSV and a CSV copy of a table read in place."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.sources.tables import list_children, rename_path

CRLF = "\r\n"


def export_single_csv(df: DataFrame, folder: str, file_name: str, order_by: list[str]) -> str:
    """Write a small report as one CSV file with a header and CR LF line ends.

    The report is sorted into one partition, so use it only for results
    whose size is bounded (a row per day, say).  Spark writes into a
    scratch folder inside ``folder``; the part file is then renamed to
    ``folder/file_name``.  Returns the file's path.
    """
    scratch = f"{folder}/_writing"
    (
        df.orderBy(*order_by)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("lineSep", CRLF)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(scratch)
    )
    parts = [name for name in list_children(df.sparkSession, scratch) if name.startswith("part-")]
    target = f"{folder}/{file_name}"
    if parts:
        rename_path(df.sparkSession, f"{scratch}/{parts[0]}", target)
    else:
        raise OSError(f"no CSV part written under {scratch}")
    return target


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by these exports back with an explicit schema."""
    return spark.read.schema(schema).option("header", True).option("lineSep", CRLF).csv(path)


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write a table as CSV files with a header; null is an empty field."""
    df.write.mode("errorifexists").option("header", True).csv(folder)


def external_csv_table(spark: SparkSession, table: str, schema: T.StructType, folder: str) -> DataFrame:
    """Define a catalog table over CSV files in place and read it.

    The table has the given columns and types; dropping and redefining it
    only changes the catalog entry, the files stay where they are.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING csv "
        f"OPTIONS (header 'true') LOCATION '{folder}'"
    )
    return spark.table(table)


def copy_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str, fmt: str = "parquet",
                version: str | None = None) -> list[tuple[str, int, int]]:
    """Copy tables, in the given order, to ``target/<name>/<version>`` in format ``fmt``.

    Each copy goes to a fresh version folder, so a rerun never overwrites an
    earlier copy; rows are counted on both sides after each copy, reading
    the copy back with the table's own schema.  Returns (name, source rows,
    target rows) per table.
    """
    version = version or f"v-{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"
    report = []
    for name, df in tables.items():
        location = f"{target.rstrip('/')}/{name}/{version}"
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(location)
        reader = spark.read.schema(df.schema).format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        report.append((name, df.count(), reader.load(location).count()))
    return report
