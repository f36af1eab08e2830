"""Extract jobs: full and delta dumps appended to the ledger, row counts, rebuilds.

Appends go through a keyed, exactly-once store, and the registry is written only
after the ledger batch is committed, so a job stopped anywhere and run again
appends nothing twice and leaves watermarks consistent with the ledger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators import cheques as ch
from cardmill.operators import receipts as rc
from cardmill.operators.extracts import (
    DELTA,
    FULL,
    apply_extract_outcomes,
    batch_row_counts as count_batch_rows,
    extract_entries,
    extract_plan,
    stamp_batch,
)
from cardmill.operators.ledger import shop_card_balances
from cardmill.operators.registry import shops_in_play
from cardmill.schemas import BALANCE
from cardmill.session import new_run_dir
from cardmill.sources.registry import read_shops, read_shops_table
from cardmill.sources.store import KeyedAppends, TableVersions
from cardmill.sources.tables import read_cheque_tables, read_receipt_tables, read_table, table_path

AS_OF = rules.DEFAULT_AS_OF


def batch_key(label: str, as_of: datetime) -> str:
    """Identity of an extract batch: a retry of the same batch reuses it."""
    return f"{label}-{as_of:%Y%m%dT%H%M%S}"


def run_dump(spark: SparkSession, tables_dir: str, layout: int, step: str, as_of: datetime, run_dir: str
             ) -> DataFrame:
    """One full or delta dump of one layout over all due shops; safe to repeat.

    Full dumps read all history; deltas read [last_sync, as_of], cheque sums
    truncated. The batch is appended under a key derived from the layout, step
    and as_of, then the registry moves: planned shops become ready, and shops
    that wrote rows move their watermarks to as_of.
    """
    ledger = KeyedAppends(spark, f"{run_dir}/ledger", base=table_path(tables_dir, "ledger"))
    registry = TableVersions(spark, f"{run_dir}/shops", "shops", initial=table_path(tables_dir, "shops"))
    shops = read_shops(spark, registry.current_path())
    plan = extract_plan(shops, as_of, steps=(step,), layouts=(layout,), exclusive=False)
    key = batch_key(f"{rules.LAYOUT_NAMES[layout]}-{step}", as_of)
    entries = extract_entries(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir), plan,
                              as_of, closed="both", bound_full=False, truncate_deltas=True)
    ledger.append(entries, key)
    written = ledger.batch(key)
    new_shops = apply_extract_outcomes(shops, plan, written, as_of).coalesce(1)
    registry.commit(key, registry.write(new_shops, key))
    return written


def _dump(spark: SparkSession, tables_dir: str, layout: int, step: str, as_of: datetime) -> DataFrame:
    run_dir = new_run_dir(spark, f"{rules.LAYOUT_NAMES[layout]}-{step}-dump")
    return run_dump(spark, tables_dir, layout, step, as_of, run_dir)


def receipt_full_dump(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Full extract of never-snapshotted receipt-layout shops, appended to the ledger."""
    return _dump(spark, tables_dir, rules.RECEIPT_LAYOUT, FULL, as_of)


def receipt_delta_dump(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Delta extract of due receipt-layout shops, appended to the ledger."""
    return _dump(spark, tables_dir, rules.RECEIPT_LAYOUT, DELTA, as_of)


def cheque_full_dump(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Full extract of never-snapshotted cheque-layout shops, appended to the ledger."""
    return _dump(spark, tables_dir, rules.CHEQUE_LAYOUT, FULL, as_of)


def cheque_delta_dump(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Delta extract of due cheque-layout shops, truncated sums, appended to the ledger."""
    return _dump(spark, tables_dir, rules.CHEQUE_LAYOUT, DELTA, as_of)


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a full-extract batch of both layouts writes per attempted shop, zero included."""
    batch = (rc.receipt_totals_full(read_receipt_tables(spark, tables_dir))
             .unionByName(ch.cheque_totals_full(read_cheque_tables(spark, tables_dir))))
    return count_batch_rows(batch, shops_in_play(read_shops_table(spark, tables_dir)))


def append_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Append the receipt totals as one batch, retry the append, and read the ledger back."""
    store = KeyedAppends(spark, f"{new_run_dir(spark, 'append-ledger')}/ledger",
                         base=table_path(tables_dir, "ledger"))
    batch = stamp_batch(rc.receipt_totals_full(read_receipt_tables(spark, tables_dir)), as_of)
    key = batch_key("receipts", as_of)
    store.append(batch, key)
    store.append(batch, key)  # the retry finds the key committed and adds nothing
    return store.read()


def rebuild_entries(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Full extracts, up to as_of, of every registered shop of both layouts, any status."""
    shops = read_shops_table(spark, tables_dir).filter(
        F.col("source_type").isin(rules.RECEIPT_LAYOUT, rules.CHEQUE_LAYOUT))
    plan = shops.select("shop_id", "source_type", F.lit(FULL).alias("step"),
                        F.lit(None).cast("timestamp_ntz").alias("window_start"))
    return extract_entries(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir), plan,
                           as_of, bound_full=True)


def rebuild_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rebuild the ledger from the sources into a new location and read it back."""
    versions = TableVersions(spark, f"{new_run_dir(spark, 'rebuild-ledger')}/ledger", "ledger", by_shop=True)
    label = batch_key("rebuild", as_of)
    versions.commit(label, versions.write(rebuild_entries(spark, tables_dir, as_of), label))
    return versions.read()


def ledger_vs_full_extract(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per shop and card: ledger balance, freshly extracted total, and their difference.

    A side counts 0 where it has no rows, and also where all its amounts are null.
    """
    zero = F.lit(0).cast(BALANCE)
    ledger = shop_card_balances(read_table(spark, tables_dir, "ledger")).select(
        "shop_id", "card_id", F.coalesce("balance", zero).alias("ledger_amount"), zero.alias("source_amount"))
    source = shop_card_balances(rebuild_entries(spark, tables_dir, as_of)).select(
        "shop_id", "card_id", zero.alias("ledger_amount"), F.coalesce("balance", zero).alias("source_amount"))
    # A union and one aggregation instead of a full outer join: null card ids group together.
    both = ledger.unionByName(source).groupBy("shop_id", "card_id").agg(
        F.sum("ledger_amount").cast(BALANCE).alias("ledger_amount"),
        F.sum("source_amount").cast(BALANCE).alias("source_amount"))
    return both.withColumn("difference", (F.col("ledger_amount") - F.col("source_amount")).cast(BALANCE))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
_SHOPS_SQL = """
SELECT shop_id, status, source_type, delta_every_hours,
       NULLIF(last_total_sync, TIMESTAMP '0001-01-01 00:00:00') AS snap,
       NULLIF(last_sync, TIMESTAMP '0001-01-01 00:00:00') AS hw
FROM shops
"""

_DELTA_DUE_SQL = ("(hw IS NULL OR date_diff('second', hw, TIMESTAMP '2026-07-01 00:00:00')"
                  " >= delta_every_hours * 3600)")

RECEIPT_FULL_DUMP_SQL = f"""
SELECT r.card_id, CAST(SUM(r.value) AS DECIMAL(28, 5)) AS amount, r.shop_id,
       TIMESTAMP '2026-07-01 00:00:00' AS batch_ts
FROM ({rc.RECEIPT_ROWS_SQL}) r JOIN ({_SHOPS_SQL}) s ON s.shop_id = r.shop_id
WHERE s.status > 0 AND s.source_type = 1 AND s.snap IS NULL
GROUP BY r.shop_id, r.card_id
"""

RECEIPT_DELTA_DUMP_SQL = f"""
SELECT r.card_id, CAST(SUM(r.value) AS DECIMAL(28, 5)) AS amount, r.shop_id,
       TIMESTAMP '2026-07-01 00:00:00' AS batch_ts
FROM ({rc.RECEIPT_ROWS_SQL}) r JOIN ({_SHOPS_SQL}) s ON s.shop_id = r.shop_id
WHERE s.status > 0 AND s.source_type = 1 AND {_DELTA_DUE_SQL}
  AND r.closed_at <= TIMESTAMP '2026-07-01 00:00:00' AND (s.hw IS NULL OR r.closed_at >= s.hw)
GROUP BY r.shop_id, r.card_id
"""

CHEQUE_FULL_DUMP_SQL = f"""
SELECT c.card_id, CAST(SUM(c.value) AS DECIMAL(28, 5)) AS amount, c.shop_id,
       TIMESTAMP '2026-07-01 00:00:00' AS batch_ts
FROM ({ch.CHEQUE_ROWS_SQL}) c JOIN ({_SHOPS_SQL}) s ON s.shop_id = c.shop_id
WHERE s.status > 0 AND s.source_type = 2 AND s.snap IS NULL
GROUP BY c.shop_id, c.percent, c.card_id
"""

CHEQUE_DELTA_DUMP_SQL = f"""
SELECT c.card_id, CAST(TRUNC(SUM(c.value)) AS DECIMAL(28, 5)) AS amount, c.shop_id,
       TIMESTAMP '2026-07-01 00:00:00' AS batch_ts
FROM ({ch.CHEQUE_ROWS_SQL}) c JOIN ({_SHOPS_SQL}) s ON s.shop_id = c.shop_id
WHERE s.status > 0 AND s.source_type = 2 AND {_DELTA_DUE_SQL}
  AND c.operated_at <= TIMESTAMP '2026-07-01 00:00:00' AND (s.hw IS NULL OR c.operated_at >= s.hw)
GROUP BY c.shop_id, c.percent, c.card_id
"""

BATCH_ROW_COUNTS_SQL = f"""
WITH b AS (
  SELECT shop_id FROM ({rc.RECEIPT_TOTALS_FULL_SQL}) r
  UNION ALL SELECT shop_id FROM ({ch.CHEQUE_TOTALS_FULL_SQL}) c
)
SELECT s.shop_id, (SELECT COUNT(*) FROM b WHERE b.shop_id = s.shop_id) AS rows
FROM shops s WHERE s.status > 0 AND s.source_type IN (1, 2)
"""

APPEND_LEDGER_SQL = f"""
SELECT card_id, amount, shop_id, batch_ts FROM ledger
UNION ALL
SELECT card_id, amount, shop_id, TIMESTAMP '2026-07-01 00:00:00' FROM ({rc.RECEIPT_TOTALS_FULL_SQL}) t
"""

REBUILD_LEDGER_SQL = f"""
SELECT r.card_id, CAST(SUM(r.value) AS DECIMAL(28, 5)) AS amount, r.shop_id,
       TIMESTAMP '2026-07-01 00:00:00' AS batch_ts
FROM ({rc.RECEIPT_ROWS_SQL}) r JOIN shops s ON s.shop_id = r.shop_id
WHERE s.source_type = 1 AND r.closed_at <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY r.shop_id, r.card_id
UNION ALL
SELECT c.card_id, CAST(SUM(c.value) AS DECIMAL(28, 5)), c.shop_id, TIMESTAMP '2026-07-01 00:00:00'
FROM ({ch.CHEQUE_ROWS_SQL}) c JOIN shops s ON s.shop_id = c.shop_id
WHERE s.source_type = 2 AND c.operated_at <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY c.shop_id, c.percent, c.card_id
"""

LEDGER_VS_FULL_EXTRACT_SQL = f"""
WITH u AS (
  SELECT shop_id, card_id, COALESCE(amount, 0) AS l, 0 AS s FROM ledger
  UNION ALL SELECT shop_id, card_id, 0, COALESCE(amount, 0) FROM ({REBUILD_LEDGER_SQL}) r
)
SELECT shop_id, card_id, CAST(SUM(l) AS DECIMAL(38, 5)) AS ledger_amount,
       CAST(SUM(s) AS DECIMAL(38, 5)) AS source_amount, CAST(SUM(l) - SUM(s) AS DECIMAL(38, 5)) AS difference
FROM u GROUP BY shop_id, card_id
"""


def ledger_drift_by_shop(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per shop: ledger and source totals, the cards whose balances differ, and the summed
    absolute difference; shops drift through double-counted edges, missed deltas or retries."""
    pairs = ledger_vs_full_extract(spark, tables_dir, as_of)
    return pairs.groupBy("shop_id").agg(
        F.sum("ledger_amount").cast(BALANCE).alias("ledger_amount"),
        F.sum("source_amount").cast(BALANCE).alias("source_amount"),
        F.count(F.when(F.col("difference") != 0, 1)).alias("cards_off"),
        F.sum(F.abs("difference")).cast(BALANCE).alias("absolute_difference"))


LEDGER_DRIFT_BY_SHOP_SQL = f"""
SELECT shop_id, CAST(SUM(ledger_amount) AS DECIMAL(38, 5)) AS ledger_amount,
       CAST(SUM(source_amount) AS DECIMAL(38, 5)) AS source_amount,
       COUNT(*) FILTER (WHERE difference <> 0) AS cards_off,
       CAST(SUM(ABS(difference)) AS DECIMAL(38, 5)) AS absolute_difference
FROM ({LEDGER_VS_FULL_EXTRACT_SQL}) p GROUP BY shop_id
"""
