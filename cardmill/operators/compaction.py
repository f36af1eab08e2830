"""Ledger compaction: one entry per card for each due shop, up to its high-water mark.

Only entries up to the mark are summed; later entries pass through unchanged.
Summing them as well while replacing only entries up to the mark would count
them twice, so this keeps every (shop, card) balance exactly.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators.registry import bounded_broadcast, compaction_due, shops_in_play
from cardmill.schemas import LEDGER_AMOUNT, LEDGER_COLUMNS, SHOP_COLUMNS


class Compacted(NamedTuple):
    ledger: DataFrame
    shops: DataFrame


def compaction_targets(shops: DataFrame, as_of: datetime, offset_seconds: int = 2) -> DataFrame:
    """Shops due for compaction at as_of: in play, both watermarks set, snapshot old enough.

    Returns shop_id, the high-water mark to sum up to, and the stamp of the result.
    """
    due = shops_in_play(shops).filter(
        F.col("last_total_sync").isNotNull() & F.col("last_sync").isNotNull() & compaction_due(as_of))
    return due.select("shop_id", F.col("last_sync").alias("high_water"),
                      F.timestamp_add("SECOND", F.lit(offset_seconds), F.col("last_sync")).alias("stamp"))


def compact_entries(ledger: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each target shop's entries up to its high-water mark by one entry per card.

    The small target list is broadcast after a size check, so untouched entries
    stream through without a shuffle; only the summed entries are aggregated, with
    map-side partial sums first.
    """
    marked = ledger.join(bounded_broadcast(targets), "shop_id", "left")
    summed = F.col("high_water").isNotNull() & (F.col("batch_ts") <= F.col("high_water"))
    passing = marked.filter(~F.coalesce(summed, F.lit(False))).select(*LEDGER_COLUMNS)
    rolled = (marked.filter(summed)
              .groupBy("shop_id", "card_id", "stamp")
              .agg(F.sum("amount").cast(LEDGER_AMOUNT).alias("amount"))
              .select("card_id", "amount", "shop_id", F.col("stamp").alias("batch_ts")))
    return passing.unionByName(rolled)


def mark_compacted(shops: DataFrame, targets: DataFrame) -> DataFrame:
    """Registry after compaction: compacted shops are ready, both watermarks at the stamp."""
    stamps = targets.select("shop_id", F.col("stamp").alias("_stamp"))
    joined = shops.join(stamps, "shop_id", "left")
    done = F.col("_stamp").isNotNull()
    replaced = {
        "status": F.when(done, F.lit(rules.STATUS_READY)).otherwise(F.col("status")),
        "last_sync": F.when(done, F.col("_stamp")).otherwise(F.col("last_sync")),
        "last_total_sync": F.when(done, F.col("_stamp")).otherwise(F.col("last_total_sync")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in SHOP_COLUMNS])


def compact_ledger(ledger: DataFrame, shops: DataFrame, as_of: datetime, offset_seconds: int = 2) -> Compacted:
    """Compact every due shop; returns the new ledger and the new registry."""
    targets = compaction_targets(shops, as_of, offset_seconds)
    return Compacted(compact_entries(ledger, targets), mark_compacted(shops, targets))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
_TARGETS_SQL = """
SELECT shop_id, hw, hw + INTERVAL 2 SECOND AS stamp
FROM (SELECT shop_id, status, source_type, compact_every_days,
             NULLIF(last_total_sync, TIMESTAMP '0001-01-01 00:00:00') AS snap,
             NULLIF(last_sync, TIMESTAMP '0001-01-01 00:00:00') AS hw FROM shops) s
WHERE status > 0 AND source_type IN (1, 2) AND snap IS NOT NULL AND hw IS NOT NULL
  AND date_diff('second', snap, TIMESTAMP '2026-07-01 00:00:00') >= compact_every_days * 86400
"""

COMPACT_LEDGER_SQL = f"""
WITH t AS ({_TARGETS_SQL})
SELECT l.card_id, l.amount, l.shop_id, l.batch_ts
FROM ledger l LEFT JOIN t ON t.shop_id = l.shop_id
WHERE t.shop_id IS NULL OR l.batch_ts > t.hw
UNION ALL
SELECT l.card_id, CAST(SUM(l.amount) AS DECIMAL(28, 5)), l.shop_id, t.stamp
FROM ledger l JOIN t ON t.shop_id = l.shop_id
WHERE l.batch_ts <= t.hw
GROUP BY l.shop_id, l.card_id, t.stamp
"""

COMPACT_LEDGER_SHOPS_SQL = f"""
WITH t AS ({_TARGETS_SQL})
SELECT s.shop_id, s.host, s.port, s.db_name,
       CASE WHEN t.shop_id IS NULL THEN NULLIF(s.last_total_sync, TIMESTAMP '0001-01-01 00:00:00')
            ELSE t.stamp END AS last_total_sync,
       CASE WHEN t.shop_id IS NULL THEN NULLIF(s.last_sync, TIMESTAMP '0001-01-01 00:00:00')
            ELSE t.stamp END AS last_sync,
       s.compact_every_days, s.delta_every_hours, s.source_type,
       CASE WHEN t.shop_id IS NULL THEN s.status ELSE 1 END AS status
FROM shops s LEFT JOIN t ON t.shop_id = s.shop_id
"""
