"""Ledger operators: balances, reports, and the roll-up and prune steps of compaction.

The registry side of every per-shop condition is broadcast after a size check,
so the ledger itself is only shuffled where it is aggregated, and then after
map-side partial aggregation, which keeps hot cards (a house card present in
every shop) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators.registry import bounded_broadcast
from cardmill.schemas import BALANCE, LEDGER_AMOUNT, LEDGER_COLUMNS


def _with_bounds(ledger: DataFrame, shops: DataFrame, how: str = "left") -> DataFrame:
    bounds = shops.select("shop_id", F.col("last_total_sync").alias("_snapshot"),
                          F.col("last_sync").alias("_high_water"))
    return ledger.join(bounded_broadcast(bounds), "shop_id", how)


def ledger_since_snapshot(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Entries written after their shop's last snapshot; a never snapshot keeps all of them.

    Entries of shops missing from the registry drop.
    """
    return (_with_bounds(ledger, shops, "inner")
            .filter(F.col("_snapshot").isNull() | (F.col("batch_ts") > F.col("_snapshot")))
            .select(*LEDGER_COLUMNS))


def _between_watermarks() -> F.Column:
    return (F.col("_snapshot").isNotNull() & F.col("_high_water").isNotNull()
            & (F.col("batch_ts") > F.col("_snapshot")) & (F.col("batch_ts") <= F.col("_high_water")))


def _sum_per_card(entries: DataFrame, stamp: F.Column) -> DataFrame:
    return (entries.groupBy("shop_id", "card_id", "_high_water")
            .agg(F.sum("amount").cast(LEDGER_AMOUNT).alias("amount"))
            .select("card_id", "amount", "shop_id", stamp.alias("batch_ts")))


def rollup_deltas(ledger: DataFrame, shops: DataFrame, offset_seconds: int = 1) -> DataFrame:
    """Compaction stage one: entries between snapshot and high-water mark summed per card,
    stamped high-water mark plus `offset_seconds`."""
    return _sum_per_card(_with_bounds(ledger, shops, "inner").filter(_between_watermarks()),
                         F.timestamp_add("SECOND", F.lit(offset_seconds), F.col("_high_water")))


def rollup_snapshot(ledger: DataFrame, shops: DataFrame, offset_seconds: int = 2) -> DataFrame:
    """Compaction stage two: every entry up to the high-water mark summed per card,
    stamped high-water mark plus `offset_seconds`; later entries are not summed."""
    upto = _with_bounds(ledger, shops, "inner").filter(
        F.col("_high_water").isNotNull() & (F.col("batch_ts") <= F.col("_high_water")))
    return _sum_per_card(upto, F.timestamp_add("SECOND", F.lit(offset_seconds), F.col("_high_water")))


def prune_deltas(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Drop entries between snapshot and high-water mark of shops with both set."""
    return (_with_bounds(ledger, shops)
            .filter(~F.coalesce(_between_watermarks(), F.lit(False)))
            .select(*LEDGER_COLUMNS))


def prune_before_snapshot(ledger: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop entries strictly older than their shop's snapshot time (`last_total_sync`)."""
    older = F.col("_snapshot").isNotNull() & (F.col("batch_ts") < F.col("_snapshot"))
    return (_with_bounds(ledger, cutoffs)
            .filter(~F.coalesce(older, F.lit(False)))
            .select(*LEDGER_COLUMNS))


def card_balances(ledger: DataFrame) -> DataFrame:
    """Lifetime balance per card over all shops; null card ids form one row."""
    return ledger.groupBy("card_id").agg(F.sum("amount").cast(BALANCE).alias("balance"))


def shop_card_balances(ledger: DataFrame) -> DataFrame:
    """Balance per shop and card: the quantity compaction preserves."""
    return ledger.groupBy("shop_id", "card_id").agg(F.sum("amount").cast(BALANCE).alias("balance"))


def ledger_duplicate_entries(ledger: DataFrame) -> DataFrame:
    """Ledger rows present more than once, as retried appends leave them, with their count."""
    return (ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def card_shop_reach(ledger: DataFrame) -> DataFrame:
    """Per card: shops with entries, and shops where its balance is positive."""
    per_shop = (ledger.filter(F.col("card_id").isNotNull())
                .groupBy("card_id", "shop_id").agg(F.sum("amount").alias("balance")))
    return per_shop.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("shops"),
        F.count(F.when(F.col("balance") > 0, 1)).alias("positive_shops"))


def top_cards_by_balance(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The n cards with the highest lifetime balance; ties by card id in byte order.

    The limit runs as a per-partition top-n followed by a merge of n rows per
    partition, so no task ever sees more than the balances of its own partition.
    """
    balances = card_balances(ledger.filter(F.col("card_id").isNotNull()))
    top = balances.orderBy(F.col("balance").desc(), F.col("card_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("balance").desc(), F.col("card_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "card_id", "balance")


PERCENTILES = (0.5, 0.9, 0.99)


def approx_balance_percentiles(ledger: DataFrame, percentiles: tuple[float, ...] = PERCENTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of lifetime card balances (rank error about 1/accuracy)."""
    balances = card_balances(ledger.filter(F.col("card_id").isNotNull()))
    approx = balances.agg(F.percentile_approx(F.col("balance").cast("double"), list(percentiles), accuracy)
                          .alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
                         F.col("values").alias("balance"))
    return approx.select(F.inline(pairs)).select(
        F.col("percentile").cast("double"), F.col("balance").cast("double"))


def threshold_crossing_dates(ledger: DataFrame, threshold: int = rules.TIER_THRESHOLD) -> DataFrame:
    """For each card, the first batch time its running balance exceeds the threshold.

    The running balance is a prefix sum over batch times, computed in two levels
    so that no single task holds a whole card's history: entries are first summed
    per (card, batch time), then per (card, day); a window over a card's days
    (a few thousand at most) gives each day its opening balance, and a window over
    the batch times inside one card-day adds the running sum within the day.
    """
    threshold_value = F.lit(threshold).cast(BALANCE)
    per_batch = (ledger.filter(F.col("card_id").isNotNull())
                 .groupBy("card_id", "batch_ts").agg(F.sum("amount").cast(BALANCE).alias("moved"))
                 .withColumn("day", F.to_date("batch_ts")))
    per_day = per_batch.groupBy("card_id", "day").agg(F.sum("moved").alias("day_moved"))
    by_day = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = per_day.select(
        "card_id", "day",
        F.coalesce(F.sum("day_moved").over(by_day), F.lit(0).cast(BALANCE)).alias("opening"))
    in_day = Window.partitionBy("card_id", "day").orderBy("batch_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (per_batch.join(openings, ["card_id", "day"])
               .select("card_id", "batch_ts",
                       (F.col("opening") + F.sum("moved").over(in_day)).cast(BALANCE).alias("balance")))
    return (running.filter(F.col("balance") > threshold_value)
            .groupBy("card_id").agg(F.min(F.struct("batch_ts", "balance")).alias("first"))
            .select("card_id", F.col("first.batch_ts").alias("crossed_at"),
                    F.col("first.balance").alias("balance_at_crossing")))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
_SHOP_BOUNDS_SQL = """
SELECT shop_id,
       NULLIF(last_total_sync, TIMESTAMP '0001-01-01 00:00:00') AS snap,
       NULLIF(last_sync, TIMESTAMP '0001-01-01 00:00:00') AS hw
FROM shops
"""

LEDGER_SINCE_SNAPSHOT_SQL = f"""
SELECT l.card_id, l.amount, l.shop_id, l.batch_ts
FROM ledger l JOIN ({_SHOP_BOUNDS_SQL}) b ON b.shop_id = l.shop_id
WHERE b.snap IS NULL OR l.batch_ts > b.snap
"""

ROLLUP_DELTAS_SQL = f"""
SELECT l.card_id, CAST(SUM(l.amount) AS DECIMAL(28, 5)) AS amount, l.shop_id,
       b.hw + INTERVAL 1 SECOND AS batch_ts
FROM ledger l JOIN ({_SHOP_BOUNDS_SQL}) b ON b.shop_id = l.shop_id
WHERE b.snap IS NOT NULL AND b.hw IS NOT NULL AND l.batch_ts > b.snap AND l.batch_ts <= b.hw
GROUP BY l.shop_id, l.card_id, b.hw
"""

ROLLUP_SNAPSHOT_SQL = f"""
SELECT l.card_id, CAST(SUM(l.amount) AS DECIMAL(28, 5)) AS amount, l.shop_id,
       b.hw + INTERVAL 2 SECOND AS batch_ts
FROM ledger l JOIN ({_SHOP_BOUNDS_SQL}) b ON b.shop_id = l.shop_id
WHERE b.hw IS NOT NULL AND l.batch_ts <= b.hw
GROUP BY l.shop_id, l.card_id, b.hw
"""

PRUNE_DELTAS_SQL = f"""
SELECT l.card_id, l.amount, l.shop_id, l.batch_ts
FROM ledger l LEFT JOIN ({_SHOP_BOUNDS_SQL}) b ON b.shop_id = l.shop_id
WHERE NOT COALESCE(b.snap IS NOT NULL AND b.hw IS NOT NULL AND l.batch_ts > b.snap AND l.batch_ts <= b.hw, FALSE)
"""

PRUNE_BEFORE_SNAPSHOT_SQL = f"""
SELECT l.card_id, l.amount, l.shop_id, l.batch_ts
FROM ledger l LEFT JOIN ({_SHOP_BOUNDS_SQL}) b ON b.shop_id = l.shop_id
WHERE NOT COALESCE(b.snap IS NOT NULL AND l.batch_ts < b.snap, FALSE)
"""

CARD_BALANCES_SQL = """
SELECT card_id, CAST(SUM(amount) AS DECIMAL(38, 5)) AS balance FROM ledger GROUP BY card_id
"""

SHOP_CARD_BALANCES_SQL = """
SELECT shop_id, card_id, CAST(SUM(amount) AS DECIMAL(38, 5)) AS balance FROM ledger GROUP BY shop_id, card_id
"""

LEDGER_DUPLICATE_ENTRIES_SQL = """
SELECT card_id, amount, shop_id, batch_ts, COUNT(*) AS copies
FROM ledger GROUP BY card_id, amount, shop_id, batch_ts HAVING COUNT(*) >= 2
"""

CARD_SHOP_REACH_SQL = """
SELECT card_id, COUNT(*) AS shops, COUNT(*) FILTER (WHERE balance > 0) AS positive_shops
FROM (SELECT card_id, shop_id, SUM(amount) AS balance FROM ledger WHERE card_id IS NOT NULL
      GROUP BY card_id, shop_id) t
GROUP BY card_id
"""

TOP_CARDS_BY_BALANCE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY balance DESC, card_id ASC) AS INTEGER) AS rank,
       card_id, balance
FROM (SELECT card_id, CAST(SUM(amount) AS DECIMAL(38, 5)) AS balance FROM ledger
      WHERE card_id IS NOT NULL GROUP BY card_id) t
QUALIFY rank <= 100
"""

THRESHOLD_CROSSING_DATES_SQL = """
WITH per_batch AS (
  SELECT card_id, batch_ts, SUM(amount) AS moved FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id, batch_ts
), running AS (
  SELECT card_id, batch_ts, SUM(moved) OVER (PARTITION BY card_id ORDER BY batch_ts) AS balance FROM per_batch
)
SELECT card_id, MIN(batch_ts) AS crossed_at,
       CAST(ARG_MIN(balance, batch_ts) AS DECIMAL(38, 5)) AS balance_at_crossing
FROM running WHERE balance > 9999999 GROUP BY card_id
"""
