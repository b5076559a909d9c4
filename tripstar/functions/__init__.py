"""Column expressions: zone-free time arithmetic, trip measures, lineage labels."""

from tripstar.functions.lineage import backfilled_source_file, in_loaded_period, monthly_file_start
from tripstar.functions.measures import (
    extra_charges,
    round_money,
    tip_percent,
    total_amount_no_mta_tax,
    trip_duration_min,
)
from tripstar.functions.time import (
    add_hours,
    calendar_parts,
    epoch_micros,
    hour_start,
    hours_since,
    month_start,
    ntz_literal,
    seconds_between,
    weekday_sunday0,
)

__all__ = [
    "add_hours",
    "backfilled_source_file",
    "calendar_parts",
    "epoch_micros",
    "extra_charges",
    "hour_start",
    "hours_since",
    "in_loaded_period",
    "month_start",
    "monthly_file_start",
    "ntz_literal",
    "round_money",
    "seconds_between",
    "tip_percent",
    "total_amount_no_mta_tax",
    "trip_duration_min",
    "weekday_sunday0",
]
