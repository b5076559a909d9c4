"""Derived trip measures of the hourly warehouse design.

All arithmetic stays in decimals and is rounded half away from zero to the
declared scale by the final cast, as a decimal column of that scale would
store it.  ANSI mode makes an overflow fail instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.functions.time import seconds_between


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def trip_duration_min(
    pickup: Column | str = "tpep_pickup_datetime",
    dropoff: Column | str = "tpep_dropoff_datetime",
) -> Column:
    """Minutes from pickup to dropoff, two places; negative when reversed."""
    return (seconds_between(pickup, dropoff) / F.lit(60)).cast("decimal(10,2)")


def tip_percent(tip: Column | str = "tip_amount", fare: Column | str = "fare_amount") -> Column:
    """Tip as a ratio of the fare (0.2 for 20%), four places; null unless fare > 0."""
    return F.when(_col(fare) > 0, _col(tip) / _col(fare)).cast("decimal(10,4)")


def extra_charges(
    mta_tax: Column | str = "mta_tax",
    improvement: Column | str = "improvement_surcharge",
    congestion: Column | str = "congestion_surcharge",
) -> Column:
    """MTA tax plus improvement and congestion surcharges, nulls as 0."""
    total = zero_if_null(mta_tax) + zero_if_null(improvement) + zero_if_null(congestion)
    return total.cast("decimal(10,2)")


def total_amount_no_mta_tax(
    total: Column | str = "total_amount", mta_tax: Column | str = "mta_tax"
) -> Column:
    """Total less MTA tax; a null tax counts as 0, a null total stays null."""
    return (_col(total) - zero_if_null(mta_tax)).cast("decimal(10,2)")


def round_money(c: Column | str) -> Column:
    """Round to cents, half away from zero, as decimal(10,2)."""
    return _col(c).cast("decimal(10,2)")
