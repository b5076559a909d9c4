"""Code labels as they were at a given time, from the dated changes of the code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.dimensions import CODE_DIMENSIONS, code_list_rows, normalized_code_entries

#: The trip column that each list's codes are in, and the name of its label.
LABELLED = {
    "vendor": ("vendorid", "vendor_label"),
    "ratecode": ("ratecodeid", "ratecode_label"),
    "payment_type": ("payment_type", "payment_label"),
    "store_and_fwd_flag": ("store_and_fwd_flag", "flag_label"),
}


def label_history(starting: dict[str, DataFrame], entries: DataFrame) -> DataFrame:
    """Every label a code has had: dimension, code, label, and the time it held (since, until).

    Starting labels hold from the beginning (``since`` is null), the last ones for
    good (``until`` is null).  Of entries delivered at the same moment the one with the
    largest number holds.
    """
    delivered = normalized_code_entries(entries).groupBy("dimension", "code", F.col("delivered_at").alias("since"))
    delivered = delivered.agg(F.max_by(F.struct(F.col("description").alias("label")), "entry_no").alias("of"))
    first = code_list_rows(starting).select(
        "dimension", "code", F.lit(None).cast("timestamp_ntz").alias("since"), F.col("description").alias("label")
    )
    labels = first.unionByName(delivered.select("dimension", "code", "since", "of.label"))
    changes = Window.partitionBy("dimension", "code").orderBy(F.col("since").asc_nulls_first())
    return labels.withColumn("until", F.lead("since").over(changes))


def labels_at_pickup(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip's id with the labels that its codes had when it began.

    An as-of join by code and time: the periods of a code don't overlap, so a trip
    meets one at most.  It is an equality join on the code, the time only chooses among
    that code's periods; the history has a row for each change and is broadcast if small.
    """
    pickup = F.col("tpep_pickup_datetime")
    for dimension in CODE_DIMENSIONS:
        column, label = LABELLED[dimension.list_name]
        periods = history.where(F.col("dimension") == dimension.table).select(
            F.col("code").alias("of"), "since", "until", F.col("label").alias(label)
        )
        begun = pickup.isNotNull() & (F.col("since").isNull() | (pickup >= F.col("since")))
        held = begun & (F.col("until").isNull() | (pickup < F.col("until")))
        trips = trips.join(periods, (F.col(column).cast("string") == F.col("of")) & held, "left").drop("of", "since", "until")
    return trips.select("trip_id", *[label for _, label in LABELLED.values()])
