"""Delivered monthly trip files: checking, conforming and loading them.

A delivered file spells columns its own way (``VendorID``, ``Airport_fee``)
and stores whole-number codes and counts as doubles with NaN for missing
values.  Loading finds the twenty required columns without regard to case,
converts them to the raw table's types and adds lineage:

* ``trip_id``: the next free key (from the raw table's load log) plus the
  row's position in its file (Parquet's ``_metadata.row_index``), so keys
  are unique across loads without sorting or numbering rows globally;
* ``source_file``: the file's base name; ``load_date``: the day of the load.

A delivery whose rows were loaded before under the same file name, or are in the
base table, is not loaded again, even if the file was copied anew.

Bad values stop the load: a fractional code or count, or an amount that
does not fit ``decimal(10,2)``, fails the write task, and a failed job
commits nothing.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.sources.tables import RawTripsTable, content_of, input_fingerprint

INT_RANGE = (-(2**31), 2**31 - 1)
MONEY_LIMIT = 100_000_000  # decimal(10,2) holds magnitudes below this


class MissingColumnError(KeyError):
    """A delivered file lacks a required column."""


def column_lookup(columns: list[str]) -> dict[str, str]:
    """Lower-case name to the file's own spelling (first spelling wins)."""
    lookup: dict[str, str] = {}
    for name in columns:
        lookup.setdefault(name.lower(), name)
    return lookup


def required_columns(df: DataFrame, file_label: str) -> dict[str, str | None]:
    """The file's column for each required name; None for an absent optional one.

    Raises ``MissingColumnError`` naming the column and the file.
    """
    lookup = column_lookup(df.columns)
    found: dict[str, str | None] = {}
    for name in schemas.REQUIRED_FILE_COLUMNS:
        if name in lookup:
            found[name] = lookup[name]
        elif name in schemas.OPTIONAL_ZERO_COLUMNS:
            found[name] = None
        else:
            raise MissingColumnError(f"cannot load without {name}: ask for a new delivery of {file_label} that has it")
    return found


def _is_fractional(dtype: str) -> bool:
    return dtype in ("double", "float")


def _nan_to_null(c: Column, dtype: str) -> Column:
    return F.nanvl(c, F.lit(None).cast(dtype)) if _is_fractional(dtype) else c


def _whole_int(c: Column, dtype: str, name: str) -> Column:
    """Integer value of a count or code; a fraction fails the load."""
    value = _nan_to_null(c, dtype)
    if _is_fractional(dtype):
        value = F.when(
            value != F.floor(value),
            F.raise_error(F.concat(F.lit(f"{name} holds a fraction: "), value.cast("string"))),
        ).otherwise(value)
    return value.cast("int")


def conform_file(df: DataFrame, file_label: str) -> DataFrame:
    """The twenty required columns, renamed to lower case and retyped.

    Codes and counts become ``int`` (NaN is null, a fraction fails), the ten
    amounts ``decimal(10,2)`` rounded half away from zero (NaN is null, an
    overflow fails), the distance stays ``double`` with NaN as null.  An
    absent ``airport_fee`` or ``cbd_congestion_fee`` loads as 0.00; nulls in
    a present one stay null.  Extra columns are dropped.
    """
    found = required_columns(df, file_label)
    types = dict(df.dtypes)
    out = []
    for name in schemas.REQUIRED_FILE_COLUMNS:
        source = found[name]
        if source is None:
            out.append(F.lit(0).cast(schemas.MONEY).alias(name))
            continue
        c, dtype = F.col(f"`{source}`"), types[source]
        if name in schemas.INT_COLUMNS:
            c = _whole_int(c, dtype, name)
        elif name in schemas.MONEY_COLUMNS:
            c = _nan_to_null(c, dtype).cast(schemas.MONEY)
        elif name == "trip_distance":
            c = _nan_to_null(c, dtype).cast("double")
        elif name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            c = c.cast("timestamp_ntz") if dtype != "timestamp_ntz" else c
        else:
            c = c.cast("string")
        out.append(c.alias(name))
    return df.select(*out, "_metadata")


def conformed_values(raw: DataFrame) -> DataFrame:
    """The twenty file columns of raw trips, with NaN as null like in conformed files."""
    types = dict(raw.dtypes)
    return raw.select(*[_nan_to_null(F.col(name), types[name]).alias(name) for name in schemas.REQUIRED_FILE_COLUMNS])


def part_offsets(df: DataFrame) -> DataFrame:
    """(part, offset): the rows before each physical file of a delivery, in path order.

    A delivery may be one file or a folder of part files; row positions
    restart in every part, so each part's keys start after the rows of the
    parts before it.
    """
    parts = df.groupBy(F.col("_metadata.file_path").alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    return parts.select("part", before.alias("offset"))


def loaded_rows(
    df: DataFrame,
    file_label: str,
    first_trip_id: int,
    load_date: dt.date | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Raw-table rows of one delivery, keys from ``first_trip_id`` on.

    ``source_name`` is the lineage label; by default each physical file's
    own base name.
    """
    conformed = conform_file(df, file_label)
    day = F.current_date() if load_date is None else F.lit(load_date)
    label = F.col("_metadata.file_name") if source_name is None else F.lit(source_name)
    offsets = F.broadcast(part_offsets(df))  # a row per part file
    return conformed.join(offsets, F.col("_metadata.file_path") == F.col("part")).select(
        (F.lit(first_trip_id) + F.col("offset") + F.col("_metadata.row_index")).alias("trip_id"),
        *schemas.REQUIRED_FILE_COLUMNS,
        label.alias("source_file"),
        day.alias("load_date"),
    )


def monthly_paths(root: str, year: int, months: list[int]) -> list[str]:
    """Paths of the monthly files ``yellow_tripdata_<year>-<MM>.parquet`` under ``root``."""
    return [f"{root.rstrip('/')}/yellow_tripdata_{year}-{month:02d}.parquet" for month in months]


def scan_monthly(spark: SparkSession, root: str, year: int, months: list[int]) -> DataFrame:
    """The conformed rows of several monthly files, as one frame.

    Each file is read with its own schema (a count stored as int64 in one
    month and as double in another cannot be read with one schema), then
    conformed to the raw types, and the files are unioned by name.  Rows
    keep their file's name in ``source_file``; keys are not assigned.
    """
    frames = []
    for path in monthly_paths(root, year, months):
        name = path.rsplit("/", 1)[-1]
        conformed = conform_file(spark.read.parquet(path), path)
        frames.append(conformed.select(*schemas.REQUIRED_FILE_COLUMNS, F.lit(name).alias("source_file")))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def ingest_file(spark: SparkSession, path: str, raw: RawTripsTable, load_date: dt.date | None = None) -> DataFrame:
    """Load one delivered file into the raw table, once; return its raw rows.

    A delivery that the log doesn't know by its path, size and time is compared with
    what was loaded, or what the base table holds, under the same name: equal
    content counts as loaded, whatever the file's time, and other content is a new month.
    """
    df = spark.read.parquet(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    required_columns(df, path)
    delivery = input_fingerprint(spark, [path])
    folder = raw.load_of(name, delivery)
    if folder is None:
        loaded, held = raw.contents_of(name), raw.base().where(F.col("source_file") == name)
        if loaded or not held.isEmpty():
            content = content_of(conform_file(df, path))
            folder = loaded.get(content)
            if folder is None and content == content_of(held):
                return held
    if folder is None:
        first = raw.reserve_keys(df.count())
        folder = raw.append(loaded_rows(df, path, first, load_date, source_name=name), name, delivery, first)
    return raw.read_loads([folder])


def ingest_files(spark: SparkSession, paths: list[str], raw: RawTripsTable,
                 load_date: dt.date | None = None) -> DataFrame:
    """Load several delivered files in name order, each with its own schema and commit; return their raw rows."""
    return functools.reduce(DataFrame.unionByName, [ingest_file(spark, path, raw, load_date) for path in sorted(paths)])


# ------------------------------------------------------------------ checks


def _failed_values(c: Column, dtype: str, expected: str) -> Column:
    """Non-null, non-NaN values of a column that would not convert."""
    present = c.isNotNull()
    if _is_fractional(dtype):
        present = present & ~F.isnan(c)
    if expected == "int":
        if _is_fractional(dtype) or dtype.startswith("decimal"):
            bad = (c != F.floor(c)) | (c < INT_RANGE[0]) | (c > INT_RANGE[1])
        elif dtype == "bigint":
            bad = (c < INT_RANGE[0]) | (c > INT_RANGE[1])
        elif dtype == "string":
            bad = c.try_cast("int").isNull()
        else:
            bad = F.lit(False)
    elif expected == "decimal(10,2)":
        if _is_fractional(dtype) or dtype.startswith("decimal") or dtype in ("int", "bigint"):
            bad = F.abs(F.round(c.cast("double") if dtype in ("int", "bigint") else c, 2)) >= MONEY_LIMIT
        else:
            bad = c.try_cast(schemas.MONEY).isNull()
    elif expected == "string":
        bad = F.char_length(c.cast("string")) != 1
    else:
        bad = F.lit(False)
    return F.count_if(present & bad)


def column_type_check(df: DataFrame, file_label: str = "") -> DataFrame:
    """Per required column: the file's type, the raw table's type, failed values.

    Columns are matched without regard to case; a missing column shows a
    null ``data_type``.  One scan counts every column's failures.
    """
    lookup = column_lookup(df.columns)
    types = dict(df.dtypes)
    expected_types = {f.name: f.dataType.simpleString() for f in schemas.RAW_TRIPS.fields}
    rows, aggs = [], []
    for i, name in enumerate(schemas.REQUIRED_FILE_COLUMNS):
        source = lookup.get(name)
        dtype = types.get(source) if source else None
        expected = expected_types[name]
        rows.append((name, dtype, expected))
        failed = _failed_values(F.col(f"`{source}`"), dtype, expected) if source else F.lit(0)
        aggs.append(failed.cast("long").alias(f"c{i}"))
    counts = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).cast("string").alias("data_type"),
            F.lit(expected).alias("expected_type"),
            F.col(f"c{i}").alias("failed_rows"),
        )
        for i, (name, dtype, expected) in enumerate(rows)
    ]
    return counts.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def _code_text(c: Column, dtype: str) -> Column:
    """A code as text: whole numbers without a decimal point, NaN as null."""
    if not _is_fractional(dtype) and not dtype.startswith("decimal"):
        return c.cast("string")
    value = _nan_to_null(c, dtype)
    whole = (value == F.floor(value)) & (F.abs(value) < 2**53)
    return F.when(whole, value.cast("long").cast("string")).otherwise(value.cast("string"))


def unknown_codes(df: DataFrame, file_label: str, fields: dict[str, str], known: DataFrame) -> DataFrame:
    """Codes of a delivered file that no list knows, with the rows that hold them.

    ``fields`` names the column checked against each list; ``known`` has the
    accepted codes as rows (list_name, code).  A missing code is unknown too.
    One scan counts all fields; only distinct codes are compared to the lists.
    """
    found, types = required_columns(df, file_label), dict(df.dtypes)
    cells = [
        F.struct(F.lit(name).alias("list_name"), _code_text(F.col(f"`{found[c]}`"), types[found[c]]).alias("code"))
        for name, c in fields.items()
    ]
    counts = df.select(F.inline(F.array(*cells))).groupBy("list_name", "code").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(known, ["list_name", "code"], "left_anti")


def duplicate_report(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows over the twenty required columns.

    Rows are equal when every column is, null equal to null and NaN to NaN
    (Spark's grouping normalises both).  Identical rows are combined
    map-side before the shuffle, so a row repeated many times costs one
    row per task.
    """
    found = required_columns(df, "the file")
    cols = [F.col(f"`{found[n]}`").alias(n) for n in schemas.REQUIRED_FILE_COLUMNS if found[n] is not None]
    groups = df.select(*cols).groupBy(*[c for c in schemas.REQUIRED_FILE_COLUMNS if found[c] is not None]).count()
    totals = groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return totals.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
