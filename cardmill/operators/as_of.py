"""As-of joins: what was in force for a key at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, changes: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """events with the column value: that of the key's latest change at or before the event, else null.

    changes has key, at, value and rank; of changes at the same time, the one with the
    highest rank is in force. Null keys and times match nothing.

    A key's events are split by day, so that one with very many is spread over as many
    tasks as days. Each such day begins with the value in force when it began, which is
    looked up once per day, not per event; within the day, events and changes are put in
    order together and the last value before an event is taken.
    """
    changes = changes.filter(F.col(key).isNotNull() & F.col(at).isNotNull())
    days = (events.select(key, F.to_date(at).alias("_day")).filter(F.col(key).isNotNull()).distinct()
            .select(key, "_day", F.lit(None).cast(dict(changes.dtypes)[value]).alias("_value"), F.lit(True).alias("_asked")))
    latest = changes.groupBy(key, F.to_date(at).alias("_day")).agg(F.max_by(F.struct(F.col(value)), F.struct(at, "rank")).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # On a day with changes of its own, the day's opening still comes from the days before.
    moved = latest.select(key, F.date_add("_day", 1).alias("_day"), F.col(f"_last.{value}").alias("_value"), F.lit(False).alias("_asked"))
    openings = (days.unionByName(moved).withColumn("_value", F.last("_value", ignorenulls=True).over(by_day))
                .filter(F.col("_asked") & F.col("_value").isNotNull()))
    columns = [F.col(name) for name in events.columns]
    # Within a day: the opening (0), then changes (1) before events (2) of the same time.
    asked = events.select(*columns, F.to_date(at).alias("_day"), F.lit(2).alias("_kind"), F.lit(0).alias("_rank"), F.lit(None).cast(dict(changes.dtypes)[value]).alias("_value"))
    known = changes.select(key, at, F.to_date(at).alias("_day"), F.lit(1).alias("_kind"), F.col("rank").alias("_rank"), F.col(value).alias("_value"))
    opened = openings.select(key, F.col("_day").cast("timestamp_ntz").alias(at), "_day", F.lit(0).alias("_kind"), F.lit(0).alias("_rank"), "_value")
    in_day = Window.partitionBy(key, "_day").orderBy(at, "_kind", "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = asked.unionByName(known, allowMissingColumns=True).unionByName(opened, allowMissingColumns=True)
    return together.withColumn(value, F.last("_value", ignorenulls=True).over(in_day)).filter("_kind = 2").select(*columns, value)
