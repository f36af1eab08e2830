"""Backfill through the streams: tables at rest are replayed in order of time.

A stream source is a folder that files arrive in. These jobs write the closing tables (or
the ledger) as a few time-ordered files to such a folder and run the streams over them, so
that history goes through the same code as new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmill.operators.cheques import CHEQUE_ROWS_SQL
from cardmill.operators.receipts import RECEIPT_KEY, RECEIPT_ROWS_SQL
from cardmill.session import new_run_dir
from cardmill.sources.store import stored_by_key
from cardmill.sources.tables import read_cheque_tables, read_receipt_tables, read_table
from cardmill.streaming.accruals import AccrualSources, accrual_totals, run_accruals
from cardmill.streaming.assembly import ReceiptStreams, read_assembled, start_assembly
from cardmill.streaming.tiers import run_tier_stream
from cardmill.streaming.trips import run_trip_stream

ARRIVAL_FILES = 4


def stage_arrivals(spark: SparkSession, tables_dir: str, table: str, ts: str, out: str, files: int = ARRIVAL_FILES
                   ) -> str:
    """Write a table as `files` Parquet files ordered by time, as a stream source folder."""
    read_table(spark, tables_dir, table).repartitionByRange(files, ts).write.parquet(out)
    return out


def _sources(spark: SparkSession, tables_dir: str, run: str) -> AccrualSources:
    """Closings as streams. Every micro-batch of a backfill may need rows from all over the other tables,
    so those are shuffled once, into buckets of the keys they are joined on."""
    receipts = read_receipt_tables(spark, tables_dir)
    cheques = read_cheque_tables(spark, tables_dir)

    def stored(table: DataFrame, name: str, *keys: str) -> DataFrame:
        return stored_by_key(table, f"{run}/by_key/{name}", keys)

    return AccrualSources(
        footers_dir=stage_arrivals(spark, tables_dir, "receipt_footers", "closed_at", f"{run}/arrivals/footers"),
        cheques_dir=stage_arrivals(spark, tables_dir, "cheques", "operated_at", f"{run}/arrivals/cheques"),
        receipts=receipts._replace(
            headers=stored(receipts.headers, "headers", *RECEIPT_KEY),
            subtotals=stored(receipts.subtotals, "subtotals", *RECEIPT_KEY),
            discounts=stored(receipts.discounts, "discounts", *RECEIPT_KEY)),
        cheques=cheques._replace(
            lines=stored(cheques.lines, "lines", "shop_id", "cheque_id"),
            line_discounts=stored(cheques.line_discounts, "line_discounts", "shop_id", "line_id"),
            cards=stored(cheques.cards, "cards", "shop_id", "card_ref")),
        by_key=True,
    )


def stream_accruals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accrued spend per shop and card after all closings have streamed in."""
    run = new_run_dir(spark, "stream-accruals")
    return accrual_totals(run_accruals(spark, _sources(spark, tables_dir, run), run, max_files_per_trigger=1))


def stream_accruals_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with a stop after the second micro-batch and a restart from the checkpoint."""
    run = new_run_dir(spark, "stream-accruals-restart")
    sources = _sources(spark, tables_dir, run)
    run_accruals(spark, sources, run, max_files_per_trigger=1, halt_after_batch=1)
    return accrual_totals(run_accruals(spark, sources, run, max_files_per_trigger=1))


def stream_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tiers after all ledger entries have streamed in, with one restart on the way."""
    run = new_run_dir(spark, "stream-tiers")
    ledger_dir = stage_arrivals(spark, tables_dir, "ledger", "batch_ts", f"{run}/arrivals/ledger")
    return run_tier_stream(spark, ledger_dir, read_table(spark, tables_dir, "tiers"), run, max_files_per_trigger=1,
                           halt_after_batch=1)


def stream_shopping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping trips after all closings have streamed in, with one restart on the way."""
    run = new_run_dir(spark, "stream-trips")
    sources = _sources(spark, tables_dir, run)
    run_trip_stream(spark, sources, run, max_files_per_trigger=1, halt_after_batch=1)
    return run_trip_stream(spark, sources, run, max_files_per_trigger=1)


def stream_receipt_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted receipts assembled from four streams, each of which arrives in an order of its own."""
    run = new_run_dir(spark, "stream-assembly")
    orders = {"receipt_headers": "receipt_id", "receipt_subtotals": "amount", "receipt_footers": "closed_at", "receipt_discounts": "receipt_id"}
    streams = ReceiptStreams(*(stage_arrivals(spark, tables_dir, table, order, f"{run}/arrivals/{table}", files=2) for table, order in orders.items()))
    start_assembly(spark, streams, f"{run}/receipts", f"{run}/checkpoint", files_per_batch=1).awaitTermination()
    return read_assembled(spark, f"{run}/receipts")


# The totals the accrual streams end with, stated in SQL for DuckDB over the raw tables.
STREAM_ACCRUALS_SQL = f"""
SELECT shop_id, card_id, CAST(SUM(value) AS DECIMAL(28, 5)) AS amount FROM (
  SELECT shop_id, card_id, value FROM ({RECEIPT_ROWS_SQL}) r
  UNION ALL SELECT shop_id, card_id, value FROM ({CHEQUE_ROWS_SQL}) c
) t GROUP BY shop_id, card_id
"""
