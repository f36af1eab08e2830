"""Data-quality reports on the source tables: what drops out of the joins and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.receipts import RECEIPT_KEY, RECEIPT_ROWS_SQL, receipt_rows
from cardmill.schemas import BALANCE, LEDGER_AMOUNT
from cardmill.sources.tables import ChequeTables, ReceiptTables


def _present(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn(flag, F.lit(True))


def receipt_dropouts(tables: ReceiptTables) -> DataFrame:
    """Per shop: receipt headers, and those lacking a subtotal, a footer or any discount row.

    All three lookups join on the receipt key, so the headers are partitioned once
    and every lookup table once; the counts come from one aggregation.
    """
    marked = (tables.headers.select(*RECEIPT_KEY)
              .join(_present(tables.subtotals, RECEIPT_KEY, "has_subtotal"), RECEIPT_KEY, "left")
              .join(_present(tables.footers, RECEIPT_KEY, "has_footer"), RECEIPT_KEY, "left")
              .join(_present(tables.discounts, RECEIPT_KEY, "has_discount"), RECEIPT_KEY, "left"))
    return marked.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(F.col("has_subtotal").isNull(), 1)).alias("no_subtotal"),
        F.count(F.when(F.col("has_footer").isNull(), 1)).alias("no_footer"),
        F.count(F.when(F.col("has_discount").isNull(), 1)).alias("no_discount"))


def cheque_dropouts(tables: ChequeTables) -> DataFrame:
    """Per shop: lines, lines without a cheque or a discount, and discount rows that dangle."""
    line_key = ["shop_id", "line_id"]
    lines = (tables.lines.select("shop_id", "line_id", "cheque_id")
             .join(_present(tables.cheques, ["shop_id", "cheque_id"], "has_cheque"), ["shop_id", "cheque_id"], "left")
             .join(_present(tables.line_discounts, line_key, "has_discount"), line_key, "left")
             .groupBy("shop_id").agg(
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("has_cheque").isNull(), 1)).alias("no_cheque"),
                 F.count(F.when(F.col("has_discount").isNull(), 1)).alias("no_discount")))
    discounts = (tables.line_discounts.select("shop_id", "line_id", "card_ref")
                 .join(_present(tables.cards, ["shop_id", "card_ref"], "has_card"), ["shop_id", "card_ref"], "left")
                 .join(_present(tables.lines, line_key, "has_line"), line_key, "left")
                 .groupBy("shop_id").agg(F.count(F.when(
                     F.col("has_card").isNull() | F.col("has_line").isNull(), 1)).alias("dangling_discounts")))
    zero = F.lit(0).cast("long")
    return lines.join(discounts, "shop_id", "full").select(
        "shop_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "no_cheque", "no_discount", "dangling_discounts")])


def fanout_receipts(tables: ReceiptTables) -> DataFrame:
    """Per shop: receipts counted more than once by the totals, extra rows and extra spend.

    The rows arrive partitioned by the receipt key from the join, so grouping by
    receipt adds no shuffle.
    """
    per_receipt = receipt_rows(tables).groupBy(*RECEIPT_KEY).agg(
        F.count(F.lit(1)).alias("k"), F.max("value").alias("value"))
    fanned = per_receipt.filter(F.col("k") >= 2)
    return fanned.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum(F.col("k") - 1).cast("long").alias("extra_rows"),
        F.sum((F.col("k") - 1) * F.col("value")).cast(LEDGER_AMOUNT).alias("extra_amount"))


def barcode_percent_conflicts(cards: DataFrame) -> DataFrame:
    """Barcodes held in one shop by records with different percents."""
    return (cards.filter(F.col("card_id").isNotNull())
            .groupBy("shop_id", "card_id")
            .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("percent")).alias("percents"))
            .filter(F.size("percents") >= 2))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
RECEIPT_DROPOUTS_SQL = """
SELECT h.shop_id, COUNT(*) AS receipts,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM receipt_subtotals s WHERE s.shop_id = h.shop_id
                   AND s.till_id = h.till_id AND s.receipt_id = h.receipt_id)) AS no_subtotal,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM receipt_footers f WHERE f.shop_id = h.shop_id
                   AND f.till_id = h.till_id AND f.receipt_id = h.receipt_id)) AS no_footer,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM receipt_discounts d WHERE d.shop_id = h.shop_id
                   AND d.till_id = h.till_id AND d.receipt_id = h.receipt_id)) AS no_discount
FROM receipt_headers h GROUP BY h.shop_id
"""

CHEQUE_DROPOUTS_SQL = """
WITH l AS (
  SELECT l.shop_id, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cheques c WHERE c.shop_id = l.shop_id
                     AND c.cheque_id = l.cheque_id)) AS no_cheque,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM line_discounts d WHERE d.shop_id = l.shop_id
                     AND d.line_id = l.line_id)) AS no_discount
  FROM cheque_lines l GROUP BY l.shop_id
), d AS (
  SELECT d.shop_id, COUNT(*) FILTER (WHERE
      NOT EXISTS (SELECT 1 FROM cards k WHERE k.shop_id = d.shop_id AND k.card_ref = d.card_ref)
      OR NOT EXISTS (SELECT 1 FROM cheque_lines x WHERE x.shop_id = d.shop_id AND x.line_id = d.line_id)
    ) AS dangling_discounts
  FROM line_discounts d GROUP BY d.shop_id
)
SELECT COALESCE(l.shop_id, d.shop_id) AS shop_id, COALESCE(l.lines, 0) AS lines,
       COALESCE(l.no_cheque, 0) AS no_cheque, COALESCE(l.no_discount, 0) AS no_discount,
       COALESCE(d.dangling_discounts, 0) AS dangling_discounts
FROM l FULL OUTER JOIN d ON l.shop_id = d.shop_id
"""

FANOUT_RECEIPTS_SQL = f"""
SELECT shop_id, COUNT(*) AS receipts, SUM(k - 1) AS extra_rows,
       CAST(SUM((k - 1) * value) AS DECIMAL(28, 5)) AS extra_amount
FROM (SELECT shop_id, till_id, receipt_id, COUNT(*) AS k, MAX(value) AS value
      FROM ({RECEIPT_ROWS_SQL}) r GROUP BY shop_id, till_id, receipt_id) t
WHERE k >= 2 GROUP BY shop_id
"""

BARCODE_PERCENT_CONFLICTS_SQL = """
SELECT shop_id, card_id, COUNT(*) AS records, LIST_SORT(LIST(DISTINCT percent)) AS percents
FROM cards WHERE card_id IS NOT NULL GROUP BY shop_id, card_id HAVING COUNT(DISTINCT percent) >= 2
"""


def normalized_card_id(card_id: F.Column) -> F.Column:
    """A card id with no-break spaces made blanks, outer blanks trimmed and letters upper-cased."""
    return F.upper(F.trim(F.regexp_replace(card_id, "\u00a0", " ")))


def card_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Card ids that differ only in case or surrounding blanks, with each spelling's balance.

    Spend under one card written several ways is split over several ledger
    balances; this lists every spelling of such cards so they can be merged on
    purpose. Balances are summed per exact spelling first (partial aggregation),
    so only one row per spelling reaches the grouping by normalized id.
    """
    per_spelling = (ledger.filter(F.col("card_id").isNotNull())
                    .groupBy("card_id").agg(F.sum("amount").cast(BALANCE).alias("balance"))
                    .withColumn("normalized_id", normalized_card_id(F.col("card_id"))))
    spellings = per_spelling.groupBy("normalized_id").agg(F.count(F.lit(1)).alias("spellings"))
    return (per_spelling.join(spellings.filter(F.col("spellings") >= 2), "normalized_id")
            .select("normalized_id", "card_id", "balance", "spellings"))


CARD_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT card_id, CAST(SUM(amount) AS DECIMAL(38, 5)) AS balance,
         UPPER(TRIM(REPLACE(card_id, chr(160), ' '))) AS normalized_id
  FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id
), n AS (SELECT normalized_id, COUNT(*) AS spellings FROM s GROUP BY normalized_id HAVING COUNT(*) >= 2)
SELECT s.normalized_id, s.card_id, s.balance, n.spellings FROM s JOIN n ON n.normalized_id = s.normalized_id
"""
