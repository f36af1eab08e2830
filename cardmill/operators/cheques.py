"""Cheque layout: line values, the line/discount/cheque/card join, and totals per barcode.

Totals are pre-aggregated per card record (shop_id, card_ref) before the card
join. That collapses every discount row of a record into one row, so the card
join sees one row per used record instead of one per discounted line, and the
join reuses the aggregate's partitioning on (shop_id, card_ref).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import line_value
from cardmill.operators.windows import in_sync_window, until
from cardmill.schemas import LEDGER_AMOUNT
from cardmill.sources.tables import ChequeTables

JOINED_COLUMNS = ["shop_id", "line_id", "cheque_id", "price", "quantity", "operated_at", "card_ref", "card_id",
                  "percent"]


def line_amounts(lines: DataFrame) -> DataFrame:
    """Every cheque line with its exact value, price times quantity."""
    return lines.select("shop_id", "line_id", "cheque_id",
                        line_value(F.col("price"), F.col("quantity")).alias("line_value"))


def join_cheques(tables: ChequeTables) -> DataFrame:
    """Each line with each of its card discounts, its cheque time and its card record."""
    return (tables.lines.select("shop_id", "line_id", "cheque_id", "price", "quantity")
            .join(tables.line_discounts.select("shop_id", "line_id", "card_ref"), ["shop_id", "line_id"])
            .join(tables.cheques.select("shop_id", "cheque_id", "operated_at"), ["shop_id", "cheque_id"])
            .join(tables.cards.select("shop_id", "card_ref", "card_id", "percent"), ["shop_id", "card_ref"])
            .select(*JOINED_COLUMNS))


def discounted_line_values(tables: ChequeTables, cheques: DataFrame | None = None) -> DataFrame:
    """One row per (line, discount row) whose cheque exists: shop_id, cheque_id, card_ref,
    operated_at, value.

    `cheques` may be a time-filtered subset of the cheque table; the joins then start from it,
    so lines outside the window are dropped before they meet discounts. Over all cheques the
    lines meet their discounts first, as most lines have none. Price and quantity are
    multiplied last: together they are half as wide as the product.
    """
    lines = tables.lines.select("shop_id", "line_id", "cheque_id", "price", "quantity")
    discounts = tables.line_discounts.select("shop_id", "line_id", "card_ref")
    timed = (tables.cheques if cheques is None else cheques).select("shop_id", "cheque_id", "operated_at")
    if cheques is None:
        joined = lines.join(discounts, ["shop_id", "line_id"]).drop("line_id").join(timed, ["shop_id", "cheque_id"])
    else:
        joined = timed.join(lines, ["shop_id", "cheque_id"]).join(discounts, ["shop_id", "line_id"])
    return joined.select("shop_id", "cheque_id", "card_ref", "operated_at", line_value(F.col("price"), F.col("quantity")).alias("value"))


def card_record_values(rows: DataFrame, tables: ChequeTables, by: Sequence[Column] = ()) -> DataFrame:
    """Values and row counts pre-aggregated per card record, then labelled with the record.

    Returns shop_id, card_ref, card_id, percent, the `by` columns, value (exact sum) and
    rows (number of joined rows). Records that do not exist drop out, as in the join.
    """
    grouped = rows.groupBy("shop_id", "card_ref", *by).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    return grouped.join(tables.cards.select("shop_id", "card_ref", "card_id", "percent"), ["shop_id", "card_ref"])


def _totals(values: DataFrame, truncate: bool) -> DataFrame:
    amount = F.sum("value")
    amount = amount.cast("long") if truncate else amount.cast(LEDGER_AMOUNT)
    return (values.groupBy("shop_id", "percent", "card_id").agg(amount.alias("amount"))
            .select("shop_id", "card_id", "amount"))


def cheque_totals_full(tables: ChequeTables, until_ts: datetime | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Line value per (shop, percent, barcode) over all history, or over a few chosen cheques; percent is not returned."""
    cheques = chosen if until_ts is None else until(tables.cheques if chosen is None else chosen, "operated_at", until_ts)
    return _totals(card_record_values(discounted_line_values(tables, cheques), tables), truncate=False)


def cheque_totals_delta(tables: ChequeTables, shops: DataFrame, as_of: datetime, closed: str = "both",
                        truncate: bool = True) -> DataFrame:
    """As the full totals, for cheques inside the shop's sync window; sums truncated toward zero."""
    cheques = in_sync_window(tables.cheques, "operated_at", shops, as_of, closed)
    return _totals(card_record_values(discounted_line_values(tables, cheques), tables), truncate=truncate)


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
CHEQUE_ROWS_SQL = """
SELECT l.shop_id, l.line_id, l.cheque_id, l.price, l.quantity, c.operated_at, d.card_ref, k.card_id, k.percent,
       l.price * l.quantity AS value
FROM cheque_lines l
JOIN line_discounts d ON d.shop_id = l.shop_id AND d.line_id = l.line_id
JOIN cheques c ON c.shop_id = l.shop_id AND c.cheque_id = l.cheque_id
JOIN cards k ON k.shop_id = d.shop_id AND k.card_ref = d.card_ref
"""

LINE_AMOUNTS_SQL = """
SELECT shop_id, line_id, cheque_id, CAST(price * quantity AS DECIMAL(31, 5)) AS line_value
FROM cheque_lines
"""

JOIN_CHEQUES_SQL = f"""
SELECT shop_id, line_id, cheque_id, price, quantity, operated_at, card_ref, card_id, percent
FROM ({CHEQUE_ROWS_SQL}) r
"""

CHEQUE_TOTALS_FULL_SQL = f"""
SELECT shop_id, card_id, CAST(SUM(value) AS DECIMAL(28, 5)) AS amount
FROM ({CHEQUE_ROWS_SQL}) r
GROUP BY shop_id, percent, card_id
"""

CHEQUE_TOTALS_DELTA_SQL = f"""
SELECT r.shop_id, r.card_id, CAST(TRUNC(SUM(r.value)) AS BIGINT) AS amount
FROM ({CHEQUE_ROWS_SQL}) r
JOIN shops s ON s.shop_id = r.shop_id
WHERE r.operated_at <= TIMESTAMP '2026-07-01 00:00:00'
  AND (s.last_sync = TIMESTAMP '0001-01-01 00:00:00' OR r.operated_at >= s.last_sync)
GROUP BY r.shop_id, r.percent, r.card_id
"""
