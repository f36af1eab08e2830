"""Shopping trips from closings that arrive as streams, however late.

Each micro-batch's purchases are summed per card, shop and hour and appended once. Those
parts can be added up in any order, so a late closing needs no open window: it joins or
connects trips when they are next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmill.operators.card_use import cheque_events, receipt_events
from cardmill.operators.trips import merged_trips, trip_parts
from cardmill.streaming.accruals import AccrualSources, Summaries, run_accruals

TRIP_PARTS = Summaries(lambda tables: trip_parts(receipt_events(tables)), lambda tables: trip_parts(cheque_events(tables, tables.cheques)))


def run_trip_stream(spark: SparkSession, sources: AccrualSources, root: str, max_files_per_trigger: int | None = None,
                    halt_after_batch: int | None = None) -> DataFrame:
    """Stream all closings in, and return the trips of all that have arrived below `root` so far."""
    return merged_trips(run_accruals(spark, sources, root, max_files_per_trigger, halt_after_batch, TRIP_PARTS, "trip_parts").read())
