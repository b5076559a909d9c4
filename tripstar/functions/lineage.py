"""Expressions over the ``source_file`` lineage label of raw trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar import codes
from tripstar.functions.time import ntz_literal


def backfilled_source_file(
    source_file: Column | str = "source_file",
    pickup: Column | str = "tpep_pickup_datetime",
    year: int = codes.BACKFILL_YEAR,
) -> Column:
    """The stored label, or ``yellow_tripdata_<year>-<MM>.parquet`` when null.

    ``MM`` is the two-digit pickup month; the year is fixed whatever the
    pickup year.  A null pickup contributes nothing, giving
    ``yellow_tripdata_<year>-.parquet``.
    """
    source_file = F.col(source_file) if isinstance(source_file, str) else source_file
    pickup = F.col(pickup) if isinstance(pickup, str) else pickup
    month = F.lpad(F.month(pickup).cast("string"), 2, "0")
    guess = F.concat_ws(
        "", F.lit(f"{codes.MONTHLY_FILE_PREFIX}{year}-"), month, F.lit(codes.MONTHLY_FILE_SUFFIX)
    )
    return F.coalesce(source_file, guess)


def monthly_file_start(source_file: Column | str = "source_file") -> Column:
    """First instant of the month a monthly file name covers, else null.

    Only names of the exact form ``yellow_tripdata_YYYY-MM.parquet`` with a
    real month parse; anything else gives null.
    """
    source_file = F.col(source_file) if isinstance(source_file, str) else source_file
    year = F.regexp_extract(source_file, codes.MONTHLY_FILE_PATTERN, 1)
    month = F.regexp_extract(source_file, codes.MONTHLY_FILE_PATTERN, 2)
    start = F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(source_file.rlike(codes.MONTHLY_FILE_PATTERN), start)


def in_loaded_period(pickup: Column | str = "tpep_pickup_datetime") -> Column:
    """True when the pickup lies in the loaded period (end exclusive)."""
    pickup = F.col(pickup) if isinstance(pickup, str) else pickup
    return (pickup >= ntz_literal(codes.LOADED_PERIOD_START)) & (
        pickup < ntz_literal(codes.LOADED_PERIOD_END)
    )
