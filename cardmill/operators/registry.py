"""Registry operators: which shops to sync, their layout, freshness, status and outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.functions import as_ntz, elapsed_at_least, status_label
from cardmill.schemas import SHOP_COLUMNS

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def bounded_broadcast(df: DataFrame, max_rows: int = rules.MAX_BROADCAST_SHOPS) -> DataFrame:
    """Mark a registry-sized side for broadcast only after checking its row count.

    Beyond the bound the side is left to the planner, which shuffles it.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def active_shops(shops: DataFrame) -> DataFrame:
    """Shops to be synced: status above zero, so updating and failed shops are retried."""
    return shops.filter(F.col("status") > 0)


def route_by_layout(shops: DataFrame) -> DataFrame:
    """Each shop's point-of-sale layout; source types without an extractor get no row."""
    layout = F.when(F.col("source_type") == rules.RECEIPT_LAYOUT, F.lit(rules.LAYOUT_NAMES[1])).when(
        F.col("source_type") == rules.CHEQUE_LAYOUT, F.lit(rules.LAYOUT_NAMES[2]))
    return (shops.filter(F.col("source_type").isin(rules.RECEIPT_LAYOUT, rules.CHEQUE_LAYOUT))
            .select("shop_id", "source_type", layout.alias("layout")))


def shops_in_play(shops: DataFrame, layouts: tuple[int, ...] = (rules.RECEIPT_LAYOUT, rules.CHEQUE_LAYOUT)
                  ) -> DataFrame:
    """Active shops whose source type has an extractor."""
    return active_shops(shops).filter(F.col("source_type").isin(*layouts))


def for_shops(df: DataFrame, shop_ids: DataFrame) -> DataFrame:
    """Rows of `df` whose shop_id is in `shop_ids`, with their multiplicity."""
    ids = bounded_broadcast(shop_ids.select("shop_id").distinct())
    return df.join(ids, "shop_id", "left_semi").select(*df.columns)


def delta_due(as_of: datetime) -> F.Column:
    """A delta is due when last_sync is never or its age reaches the delta period."""
    return F.col("last_sync").isNull() | elapsed_at_least(
        as_of, F.col("last_sync"), F.col("delta_every_hours").cast("long") * SECONDS_PER_HOUR)


def compaction_due(as_of: datetime) -> F.Column:
    """Compaction is due when the snapshot is never or its age reaches the compaction period."""
    return F.col("last_total_sync").isNull() | elapsed_at_least(
        as_of, F.col("last_total_sync"), F.col("compact_every_days").cast("long") * SECONDS_PER_DAY)


def shop_freshness(shops: DataFrame, as_of: datetime) -> DataFrame:
    """Per shop, whether a full extract, a delta or a compaction is due at as_of."""
    return shops.select(
        "shop_id",
        F.col("last_total_sync").isNull().alias("needs_full"),
        delta_due(as_of).alias("needs_delta"),
        compaction_due(as_of).alias("needs_compaction"),
    )


def shop_status_report(shops: DataFrame) -> DataFrame:
    """Each shop's status as '<code> [<text>]'."""
    return shops.select("shop_id", "status", status_label(F.col("status")).alias("status_label"))


def registry_anomalies(shops: DataFrame, as_of: datetime) -> DataFrame:
    """One row per (shop, problem) that would make sync decisions wrong or impossible."""
    lts, ls = F.col("last_total_sync"), F.col("last_sync")
    now = as_ntz(as_of)
    checks = {
        "watermark_order": lts.isNotNull() & ls.isNotNull() & (ls < lts),
        "snapshot_missing": lts.isNull() & ls.isNotNull(),
        "future_watermark": (lts > now) | (ls > now),
        "unknown_status": ~F.col("status").isin(*rules.STATUS_TEXT),
        "no_layout": ~F.col("source_type").isin(rules.RECEIPT_LAYOUT, rules.CHEQUE_LAYOUT),
        "bad_period": (F.col("compact_every_days") <= 0) | (F.col("delta_every_hours") <= 0),
        "host_blank": (F.col("host") == "") | F.col("host").rlike(r"^\s|\s$"),
    }
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (shops.select("shop_id", F.explode(flagged).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def _event_rank() -> F.Column:
    """Position of an outcome in the order outcomes apply at equal times; unknown texts rank first."""
    rank = F.lit(-1)
    for i, event in enumerate(rules.OUTCOME_EVENTS):
        rank = F.when(F.col("event") == event, F.lit(i)).otherwise(rank)
    return rank


def apply_sync_outcomes(shops: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Registry after applying logged sync outcomes in time order.

    Every outcome overwrites what it sets, so the final value of a column is the
    one set by the last outcome that touches it: a per-shop arg-max, computed with
    partial aggregation and no per-shop ordering of the log.
    """
    status_of = F.lit(None).cast("int")
    for event, status in rules.OUTCOME_STATUS.items():
        status_of = F.when(F.col("event") == event, F.lit(status)).otherwise(status_of)
    known = outcomes.filter(F.col("event").isin(*rules.OUTCOME_EVENTS)).select(
        "shop_id", "event", "at", _event_rank().alias("rank"), status_of.alias("new_status"))
    last = F.max(F.when(F.col("new_status").isNotNull(), F.struct("at", "rank", "new_status")))
    moved = known.groupBy("shop_id").agg(
        last["new_status"].alias("new_status"),
        F.max(F.when(F.col("event").isin(*rules.OUTCOMES_MOVING_LAST_SYNC), F.col("at"))).alias("new_last_sync"),
        F.max(F.when(F.col("event").isin(*rules.OUTCOMES_MOVING_SNAPSHOT), F.col("at"))).alias("new_snapshot"),
    )
    joined = shops.join(moved, "shop_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("new_status"), F.col("status")).alias("status") if c == "status"
            else F.coalesce(F.col("new_last_sync"), F.col("last_sync")).alias("last_sync") if c == "last_sync"
            else F.coalesce(F.col("new_snapshot"), F.col("last_total_sync")).alias("last_total_sync")
            if c == "last_total_sync"
            else F.col(c)
            for c in SHOP_COLUMNS
        ]
    )


def shop_failure_report(outcomes: DataFrame) -> DataFrame:
    """Per shop: distinct logged outcomes, failures, unreachable probes and the latest outcome."""
    distinct = outcomes.select("shop_id", "event", "at").distinct()
    return distinct.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event").isin(*rules.FAILURE_OUTCOMES), 1)).alias("failures"),
        F.count(F.when(F.col("event") == "unreachable", 1)).alias("unreachable"),
        F.max(F.struct("at", _event_rank().alias("rank"), "event"))["event"].alias("last_event"),
        F.max("at").alias("last_at"),
    )


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
_LOADED_SHOPS_SQL = """
SELECT shop_id, host, port, db_name,
       NULLIF(last_total_sync, TIMESTAMP '0001-01-01 00:00:00') AS last_total_sync,
       NULLIF(last_sync, TIMESTAMP '0001-01-01 00:00:00') AS last_sync,
       compact_every_days, delta_every_hours, source_type, status
FROM shops
"""

ACTIVE_SHOPS_SQL = f"SELECT * FROM ({_LOADED_SHOPS_SQL}) s WHERE status > 0"

ROUTE_BY_LAYOUT_SQL = """
SELECT shop_id, source_type, CASE source_type WHEN 1 THEN 'receipt' ELSE 'cheque' END AS layout
FROM shops WHERE source_type IN (1, 2)
"""

FOR_SHOPS_SQL = """
SELECT l.card_id, l.amount, l.shop_id, l.batch_ts FROM ledger l
WHERE l.shop_id IN (SELECT shop_id FROM shops WHERE status = 1 AND source_type = 2)
"""

SHOP_FRESHNESS_SQL = f"""
SELECT shop_id,
       last_total_sync IS NULL AS needs_full,
       last_sync IS NULL OR date_diff('second', last_sync, TIMESTAMP '2026-07-01 00:00:00')
                            >= delta_every_hours * 3600 AS needs_delta,
       last_total_sync IS NULL OR date_diff('second', last_total_sync, TIMESTAMP '2026-07-01 00:00:00')
                            >= compact_every_days * 86400 AS needs_compaction
FROM ({_LOADED_SHOPS_SQL}) s
"""

SHOP_STATUS_REPORT_SQL = """
SELECT shop_id, status, CAST(status AS VARCHAR) || ' [' || CASE status WHEN 0 THEN 'inactive'
       WHEN 1 THEN 'unlocked' WHEN 2 THEN 'updating' WHEN 3 THEN 'error' WHEN 4 THEN 'connection error'
       ELSE 'unknown' END || ']' AS status_label
FROM shops
"""

REGISTRY_ANOMALIES_SQL = f"""
WITH s AS ({_LOADED_SHOPS_SQL})
SELECT shop_id, 'watermark_order' AS problem FROM s
  WHERE last_total_sync IS NOT NULL AND last_sync IS NOT NULL AND last_sync < last_total_sync
UNION ALL SELECT shop_id, 'snapshot_missing' FROM s WHERE last_total_sync IS NULL AND last_sync IS NOT NULL
UNION ALL SELECT shop_id, 'future_watermark' FROM s
  WHERE last_total_sync > TIMESTAMP '2026-07-01 00:00:00' OR last_sync > TIMESTAMP '2026-07-01 00:00:00'
UNION ALL SELECT shop_id, 'unknown_status' FROM s WHERE status NOT IN (0, 1, 2, 3, 4)
UNION ALL SELECT shop_id, 'no_layout' FROM s WHERE source_type NOT IN (1, 2)
UNION ALL SELECT shop_id, 'bad_period' FROM s WHERE compact_every_days <= 0 OR delta_every_hours <= 0
UNION ALL SELECT shop_id, 'host_blank' FROM s WHERE host = '' OR regexp_matches(host, '^\\s|\\s$')
"""

_EVENT_RANK_SQL = """
CASE event WHEN 'step_started' THEN 0 WHEN 'full_written' THEN 1 WHEN 'delta_written' THEN 2
  WHEN 'no_rows' THEN 3 WHEN 'compacted' THEN 4 WHEN 'step_failed' THEN 5 WHEN 'full_query_failed' THEN 6
  WHEN 'unreachable' THEN 7 WHEN 'nothing_due' THEN 8 ELSE -1 END
"""

APPLY_SYNC_OUTCOMES_SQL = f"""
WITH e AS (
  SELECT shop_id, event, "at", {_EVENT_RANK_SQL} AS rnk,
         CASE WHEN event = 'step_started' THEN 2
              WHEN event IN ('full_written', 'delta_written', 'no_rows', 'compacted') THEN 1
              WHEN event IN ('step_failed', 'full_query_failed') THEN 3
              WHEN event = 'unreachable' THEN 4 END AS new_status
  FROM sync_outcomes
  WHERE event IN ('step_started', 'full_written', 'delta_written', 'no_rows', 'compacted', 'step_failed',
                  'full_query_failed', 'unreachable', 'nothing_due')
), m AS (
  SELECT shop_id,
         ARG_MAX(new_status, ("at", rnk)) FILTER (WHERE new_status IS NOT NULL) AS new_status,
         MAX("at") FILTER (WHERE event IN ('full_written', 'delta_written', 'compacted')) AS new_last_sync,
         MAX("at") FILTER (WHERE event IN ('full_written', 'compacted')) AS new_snapshot
  FROM e GROUP BY shop_id
)
SELECT s.shop_id, s.host, s.port, s.db_name,
       COALESCE(m.new_snapshot, s.last_total_sync) AS last_total_sync,
       COALESCE(m.new_last_sync, s.last_sync) AS last_sync,
       s.compact_every_days, s.delta_every_hours, s.source_type,
       COALESCE(m.new_status, s.status) AS status
FROM ({_LOADED_SHOPS_SQL}) s LEFT JOIN m ON m.shop_id = s.shop_id
"""

SHOP_FAILURE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT shop_id, event, "at" FROM sync_outcomes)
SELECT shop_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event IN ('step_failed', 'full_query_failed')) AS failures,
       COUNT(*) FILTER (WHERE event = 'unreachable') AS unreachable,
       ARG_MAX(event, ("at", {_EVENT_RANK_SQL})) AS last_event,
       MAX("at") AS last_at
FROM d GROUP BY shop_id
"""
