"""Extracts: which shops get a full or a delta extract, and the ledger entries they produce.

One pass per layout serves every shop: the per-shop plan (step and window start)
is broadcast onto the closing table (footers or cheques), which is filtered
before the big joins, so each source table is scanned once whatever mix of full
and delta shops the batch holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.functions import as_ntz
from cardmill.operators.cheques import card_record_values, discounted_line_values
from cardmill.operators.receipts import receipt_rows
from cardmill.operators.registry import bounded_broadcast, delta_due, shops_in_play
from cardmill.schemas import BALANCE, LEDGER_AMOUNT, SHOP_COLUMNS
from cardmill.sources.tables import ChequeTables, ReceiptTables

FULL = "full"
DELTA = "delta"


def extract_plan(shops: DataFrame, as_of: datetime, steps: tuple[str, ...] = (FULL, DELTA),
                 layouts: tuple[int, ...] = (rules.RECEIPT_LAYOUT, rules.CHEQUE_LAYOUT),
                 exclusive: bool = True) -> DataFrame:
    """Per shop in play, the extract it gets at as_of.

    With `exclusive` (a sync cycle) a never-snapshotted shop gets 'full' and any
    other shop 'delta' when one is due. Without it, each requested step is chosen
    on its own condition: 'full' when never snapshotted, 'delta' when due.
    Returns shop_id, source_type, step and window_start (the high-water mark a
    delta starts from; null for full extracts and for never-synced shops).
    """
    full_due = F.col("last_total_sync").isNull()
    if exclusive:
        step = F.when(full_due, F.lit(FULL)).when(delta_due(as_of), F.lit(DELTA))
    elif steps == (FULL,):
        step = F.when(full_due, F.lit(FULL))
    elif steps == (DELTA,):
        step = F.when(delta_due(as_of), F.lit(DELTA))
    else:
        raise ValueError("a non-exclusive plan takes exactly one step")
    plan = shops_in_play(shops, layouts).select(
        "shop_id", "source_type", step.alias("step"),
        F.when(step == DELTA, F.col("last_sync")).alias("window_start"))
    return plan.filter(F.col("step").isin(*steps))


def earliest_starts(plan: DataFrame) -> dict[int, datetime | None]:
    """Per layout, the earliest window start of the planned shops, None where a window is open.

    One aggregate over the registry-sized plan; the bounds become literal filters
    that reach the scans of the closing tables.
    """
    rows = plan.groupBy("source_type").agg(
        F.min("window_start").alias("lo"), F.count(F.when(F.col("window_start").isNull(), 1)).alias("open")
    ).collect()
    return {r["source_type"]: None if r["open"] else r["lo"] for r in rows}


def _in_window(ts: str, as_of: datetime, closed: str, bound_full: bool) -> Column:
    start = F.col("window_start")
    after = F.col(ts) >= start if closed == "both" else F.col(ts) > start
    lower = start.isNull() | after
    upper = F.col(ts) <= as_ntz(as_of)
    if not bound_full:
        upper = upper | (F.col("step") == FULL)
    return lower & upper


def extract_entries(receipts: ReceiptTables, cheques: ChequeTables, plan: DataFrame, as_of: datetime,
                    closed: str = "right", bound_full: bool = True, truncate_deltas: bool = True) -> DataFrame:
    """Ledger entries of one extract batch, stamped as_of.

    Receipt-layout shops give one entry per (shop, card); cheque-layout shops one
    per (shop, percent, barcode), with delta sums truncated toward zero when
    `truncate_deltas`. Full extracts read events up to as_of (`bound_full`) or
    all history; deltas read their shop's window, `closed` 'right' or 'both'.
    """
    plan = bounded_broadcast(plan.select("shop_id", "source_type", "step", "window_start"))
    stamp = as_ntz(as_of)
    lowest = earliest_starts(plan)

    def closings(table: DataFrame, ts: str, layout: int) -> DataFrame:
        chosen = plan.filter(F.col("source_type") == layout).drop("source_type")
        df = table.filter(F.col(ts) <= stamp) if bound_full else table
        if lowest.get(layout) is not None:
            df = df.filter(F.col(ts) >= as_ntz(lowest[layout]))
        return df.join(chosen, "shop_id").filter(_in_window(ts, as_of, closed, bound_full))

    footers = closings(receipts.footers, "closed_at", rules.RECEIPT_LAYOUT).select(*receipts.footers.columns)
    receipt_entries = (receipt_rows(receipts._replace(footers=footers))
                       .groupBy("shop_id", "card_id").agg(F.sum("value").cast(LEDGER_AMOUNT).alias("amount")))

    timed = closings(cheques.cheques, "operated_at", rules.CHEQUE_LAYOUT).select(*cheques.cheques.columns)
    per_card = (card_record_values(discounted_line_values(cheques, timed), cheques)
                .groupBy("shop_id", "percent", "card_id").agg(F.sum("value").alias("amount")))
    amount = F.col("amount").cast(LEDGER_AMOUNT)
    if truncate_deltas:
        amount = F.when(F.col("step") == DELTA, F.col("amount").cast("long").cast(LEDGER_AMOUNT)).otherwise(amount)
    cheque_entries = (per_card.join(plan.select("shop_id", "step"), "shop_id")
                      .select("shop_id", "card_id", amount.alias("amount")))

    return stamp_batch(receipt_entries.unionByName(cheque_entries), as_of)


def first_batch(ts: Column, batches: Sequence[datetime]) -> Column:
    """The first of some ascending batch times that is not before `ts`; null after the last."""
    return F.coalesce(*[F.when(ts <= as_ntz(batch), as_ntz(batch)) for batch in batches])


def counted_history(receipts: ReceiptTables, cheques: ChequeTables, shops: DataFrame, batches: Sequence[datetime]) -> DataFrame:
    """Counted spend that extracts at some ascending batch times can find, from the registry before the first.

    Returns source_type, shop_id, percent, card_id, at and value. Windows of later batches start at
    earlier ones, so spend is summed up to the first batch after it (`at`), and what a shop had
    extracted before is left out ahead of the joins of the source tables.
    """
    starts = shops_in_play(shops).select("shop_id", "source_type", F.when(F.col("last_total_sync").isNotNull(), F.col("last_sync")).alias("window_start"))

    def closings(table: DataFrame, ts: str, layout: int) -> DataFrame:
        chosen = bounded_broadcast(starts.filter(F.col("source_type") == layout).drop("source_type"))
        return (table.filter(F.col(ts) <= as_ntz(batches[-1])).join(chosen, "shop_id")
                .filter(F.col("window_start").isNull() | (F.col(ts) > F.col("window_start")))
                .withColumn(ts, first_batch(F.col(ts), batches)).select(*table.columns))

    footers = closings(receipts.footers, "closed_at", rules.RECEIPT_LAYOUT)
    receipt_spend = receipt_rows(receipts._replace(footers=footers)).select(
        F.lit(rules.RECEIPT_LAYOUT).alias("source_type"), "shop_id", F.lit(None).cast("int").alias("percent"), "card_id",
        F.col("closed_at").alias("at"), F.col("value").cast(BALANCE).alias("value"))
    timed = closings(cheques.cheques, "operated_at", rules.CHEQUE_LAYOUT)
    cheque_spend = card_record_values(discounted_line_values(cheques, timed), cheques, [F.col("operated_at")]).select(
        F.lit(rules.CHEQUE_LAYOUT).alias("source_type"), "shop_id", "percent", "card_id",
        F.col("operated_at").alias("at"), F.col("value").cast(BALANCE).alias("value"))
    return (receipt_spend.unionByName(cheque_spend).groupBy("source_type", "shop_id", "percent", "card_id", "at")
            .agg(F.sum("value").cast(BALANCE).alias("value")))


def planned_spend(history: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows of a counted history with each planned extract (see `extract_plan`, with its batch_ts) that reads them."""
    start = F.col("window_start")
    return (history.join(bounded_broadcast(plans), ["shop_id", "source_type"])
            .filter((F.col("at") <= F.col("batch_ts")) & (start.isNull() | (F.col("at") > start))))


def entries_from_history(history: DataFrame, plans: DataFrame) -> DataFrame:
    """The entries that extract_entries makes by default, for the plans of many batches at once."""
    totals = (planned_spend(history, plans).groupBy("source_type", "shop_id", "percent", "card_id", "step", "batch_ts")
              .agg(F.sum("value").alias("amount")))
    truncated = (F.col("source_type") == rules.CHEQUE_LAYOUT) & (F.col("step") == DELTA)
    amount = F.when(truncated, F.col("amount").cast("long").cast(LEDGER_AMOUNT)).otherwise(F.col("amount").cast(LEDGER_AMOUNT))
    return totals.select("card_id", amount.alias("amount"), "shop_id", "batch_ts")


def stamp_batch(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Per-card totals shaped as ledger rows of one batch, stamped with its time."""
    return totals.select("card_id", F.col("amount").cast(LEDGER_AMOUNT).alias("amount"), "shop_id",
                         as_ntz(as_of).alias("batch_ts"))


def batch_row_counts(batch: DataFrame, attempted: DataFrame) -> DataFrame:
    """Rows a batch holds per attempted shop, zero included.

    `batch` may also be given already counted, as (shop_id, rows).
    """
    counts = batch if batch.columns == ["shop_id", "rows"] else (
        batch.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows")))
    return (attempted.select("shop_id").distinct().join(counts, "shop_id", "left")
            .select("shop_id", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def apply_extract_outcomes(shops: DataFrame, plan: DataFrame, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Registry after an extract batch: planned shops become ready; shops that wrote rows
    move last_sync to as_of, and full extracts also the snapshot time. `batch` is the
    batch's ledger rows or their (shop_id, rows) counts."""
    counts = batch_row_counts(batch, plan)
    # Registry joined with registry-sized outcomes: both sides are small, no broadcast hint needed.
    outcome = plan.select("shop_id", "step").join(counts, "shop_id")
    joined = shops.join(outcome, "shop_id", "left")
    planned = F.col("step").isNotNull()
    wrote = planned & (F.col("rows") > 0)
    stamp = as_ntz(as_of)
    replaced = {
        "status": F.when(planned, F.lit(rules.STATUS_READY)).otherwise(F.col("status")),
        "last_sync": F.when(wrote, stamp).otherwise(F.col("last_sync")),
        "last_total_sync": F.when(wrote & (F.col("step") == FULL), stamp).otherwise(F.col("last_total_sync")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in SHOP_COLUMNS])

