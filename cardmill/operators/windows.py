"""Time filters: each shop's sync window, and a daily time-of-day range."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions import as_ntz, within_daily_range
from cardmill.operators.registry import bounded_broadcast

CLOSED_CHOICES = ("both", "right")


def earliest_start(bounds: DataFrame, start: str) -> datetime | None:
    """The earliest window start over registry-sized `bounds`, or None if any window is open.

    Used as a literal lower bound that reaches the Parquet scan, so files and row
    groups entirely older than every shop's window are skipped.
    """
    row = bounds.agg(F.min(start).alias("lo"), F.count(F.when(F.col(start).isNull(), 1)).alias("open")).first()
    return None if row is None or row["open"] or row["lo"] is None else row["lo"]


def in_sync_window(events: DataFrame, ts: str, shops: DataFrame, as_of: datetime,
                   closed: str = "both") -> DataFrame:
    """Events from their shop's last_sync up to as_of.

    `closed='both'` includes last_sync itself, `'right'` excludes it so that
    consecutive windows never count an event twice. A never last_sync means no
    lower bound; events of shops missing from the registry drop. The literal
    upper bound reaches the Parquet scan; the per-shop lower bound comes from a
    broadcast of the registry, so the events are never shuffled for it.
    """
    if closed not in CLOSED_CHOICES:
        raise ValueError(f"closed must be one of {CLOSED_CHOICES}")
    bounds = bounded_broadcast(shops.select("shop_id", F.col("last_sync").alias("_window_start")))
    start = F.col("_window_start")
    after_start = F.col(ts) >= start if closed == "both" else F.col(ts) > start
    lowest = earliest_start(bounds, "_window_start")
    if lowest is not None:
        events = events.filter(F.col(ts) >= as_ntz(lowest))
    return (events.filter(F.col(ts) <= as_ntz(as_of))
            .join(bounds, "shop_id")
            .filter(start.isNull() | after_start)
            .drop("_window_start"))


def until(events: DataFrame, ts: str, as_of: datetime | None) -> DataFrame:
    """Events at or before as_of; all events when as_of is None."""
    return events if as_of is None else events.filter(F.col(ts) <= as_ntz(as_of))


def in_daily_hours(events: DataFrame, ts: str, start: time, end: time) -> DataFrame:
    """Events whose time of day lies in [start, end], wrapping midnight when end < start."""
    return events.filter(within_daily_range(F.col(ts), start, end))


IN_SYNC_WINDOW_SQL = """
SELECT f.shop_id, f.till_id, f.receipt_id, f.result, f.closed_at
FROM receipt_footers f
JOIN shops s ON s.shop_id = f.shop_id
WHERE f.closed_at <= TIMESTAMP '2026-07-01 00:00:00'
  AND (s.last_sync = TIMESTAMP '0001-01-01 00:00:00' OR f.closed_at >= s.last_sync)
"""

IN_DAILY_HOURS_SQL = """
SELECT shop_id, till_id, receipt_id, result, closed_at
FROM receipt_footers
WHERE CAST(closed_at AS TIME) >= TIME '22:00:00' OR CAST(closed_at AS TIME) <= TIME '06:00:00'
"""
