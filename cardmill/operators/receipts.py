"""Receipt layout: assemble receipts, keep those that count, sign them and total per card.

All four tables join on (shop_id, till_id, receipt_id), so each input is
hash-partitioned once and the three joins run without re-shuffling. The
filters of `eligible_receipts` reach the Parquet scans of their own tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.functions import signed_receipt_value
from cardmill.operators.windows import in_sync_window, until
from cardmill.schemas import LEDGER_AMOUNT
from cardmill.sources.tables import ReceiptTables

RECEIPT_KEY = ["shop_id", "till_id", "receipt_id"]
JOINED_COLUMNS = ["shop_id", "till_id", "receipt_id", "receipt_type", "amount", "result", "closed_at",
                  "card_id", "deleted"]
SIGNED_COLUMNS = ["shop_id", "till_id", "receipt_id", "card_id", "receipt_type", "closed_at", "signed_amount"]


def join_receipts(tables: ReceiptTables) -> DataFrame:
    """Header, subtotal, footer and each discount row of a receipt; incomplete receipts drop out.

    The joins start from the footers, which callers cut to a time window.
    """
    return (tables.footers.select(*RECEIPT_KEY, "result", "closed_at")
            .join(tables.headers.select(*RECEIPT_KEY, "receipt_type"), RECEIPT_KEY)
            .join(tables.subtotals.select(*RECEIPT_KEY, "amount"), RECEIPT_KEY)
            .join(tables.discounts.select(*RECEIPT_KEY, "card_id", "deleted"), RECEIPT_KEY)
            .select(*JOINED_COLUMNS))


def eligible_receipts(joined: DataFrame) -> DataFrame:
    """Rows that count toward card spend: card present, discount kept, closed normally, counted type."""
    return joined.filter(
        (F.col("deleted") == 0)
        & F.col("card_id").isNotNull()
        & (F.col("result") == 0)
        & F.col("receipt_type").isin(*rules.COUNTED_RECEIPT_TYPES)
    )


def signed_amounts(eligible: DataFrame) -> DataFrame:
    """Each eligible row with its signed value: returns negative, sales positive."""
    return eligible.select(
        "shop_id", "till_id", "receipt_id", "card_id", "receipt_type", "closed_at",
        signed_receipt_value(F.col("receipt_type"), F.col("amount")).alias("signed_amount"))


def receipt_rows(tables: ReceiptTables) -> DataFrame:
    """Counted receipt rows with their signed value: shop_id, till_id, receipt_id, card_id,
    receipt_type, closed_at, value."""
    return signed_amounts(eligible_receipts(join_receipts(tables))).withColumnRenamed("signed_amount", "value")


def totals_per_card(rows: DataFrame) -> DataFrame:
    """Sum of values per (shop, card); zero and negative totals stay, all-null sums are null."""
    return rows.groupBy("shop_id", "card_id").agg(F.sum("value").cast(LEDGER_AMOUNT).alias("amount"))


def receipt_totals_full(tables: ReceiptTables, until_ts: datetime | None = None) -> DataFrame:
    """Net spend per shop and card over all receipt history, optionally up to a time."""
    return totals_per_card(until(receipt_rows(tables), "closed_at", until_ts))


def receipt_totals_delta(tables: ReceiptTables, shops: DataFrame, as_of: datetime,
                         closed: str = "both") -> DataFrame:
    """Net spend per shop and card for receipts closed inside the shop's sync window."""
    footers = in_sync_window(tables.footers, "closed_at", shops, as_of, closed).select(*tables.footers.columns)
    return totals_per_card(receipt_rows(tables._replace(footers=footers)))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
RECEIPT_ROWS_SQL = """
SELECT h.shop_id, h.till_id, h.receipt_id, d.card_id, h.receipt_type, f.closed_at,
       CASE WHEN h.receipt_type IN (1, 4, 9, 10) THEN -s.amount ELSE s.amount END AS value
FROM receipt_headers h
JOIN receipt_subtotals s ON s.shop_id = h.shop_id AND s.till_id = h.till_id AND s.receipt_id = h.receipt_id
JOIN receipt_footers f ON f.shop_id = h.shop_id AND f.till_id = h.till_id AND f.receipt_id = h.receipt_id
JOIN receipt_discounts d ON d.shop_id = h.shop_id AND d.till_id = h.till_id AND d.receipt_id = h.receipt_id
WHERE d.deleted = 0 AND d.card_id IS NOT NULL AND f.result = 0 AND h.receipt_type IN (0, 1, 4, 5, 8, 9, 10)
"""

JOIN_RECEIPTS_SQL = """
SELECT h.shop_id, h.till_id, h.receipt_id, h.receipt_type, s.amount, f.result, f.closed_at, d.card_id, d.deleted
FROM receipt_headers h
JOIN receipt_subtotals s ON s.shop_id = h.shop_id AND s.till_id = h.till_id AND s.receipt_id = h.receipt_id
JOIN receipt_footers f ON f.shop_id = h.shop_id AND f.till_id = h.till_id AND f.receipt_id = h.receipt_id
JOIN receipt_discounts d ON d.shop_id = h.shop_id AND d.till_id = h.till_id AND d.receipt_id = h.receipt_id
"""

ELIGIBLE_RECEIPTS_SQL = f"""
SELECT * FROM ({JOIN_RECEIPTS_SQL}) j
WHERE deleted = 0 AND card_id IS NOT NULL AND result = 0 AND receipt_type IN (0, 1, 4, 5, 8, 9, 10)
"""

SIGNED_AMOUNTS_SQL = f"""
SELECT shop_id, till_id, receipt_id, card_id, receipt_type, closed_at,
       CAST(value AS DECIMAL(18, 2)) AS signed_amount
FROM ({RECEIPT_ROWS_SQL}) r
"""

RECEIPT_TOTALS_FULL_SQL = f"""
SELECT shop_id, card_id, CAST(SUM(value) AS DECIMAL(28, 5)) AS amount
FROM ({RECEIPT_ROWS_SQL}) r
GROUP BY shop_id, card_id
"""

RECEIPT_TOTALS_DELTA_SQL = f"""
SELECT r.shop_id, r.card_id, CAST(SUM(r.value) AS DECIMAL(28, 5)) AS amount
FROM ({RECEIPT_ROWS_SQL}) r
JOIN shops s ON s.shop_id = r.shop_id
WHERE r.closed_at <= TIMESTAMP '2026-07-01 00:00:00'
  AND (s.last_sync = TIMESTAMP '0001-01-01 00:00:00' OR r.closed_at >= s.last_sync)
GROUP BY r.shop_id, r.card_id
"""
