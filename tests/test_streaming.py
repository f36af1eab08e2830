"""Streams end where the batch jobs do: accruals equal batch totals, also after a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators.cheques import cheque_totals_full
from cardmill.operators.receipts import receipt_totals_full
from cardmill.session import new_run_dir
from cardmill.sources.tables import read_cheque_tables, read_receipt_tables, read_table
from cardmill.streaming.accruals import AccrualSources, accrual_totals, run_accruals
from cardmill.streaming.tiers import run_tier_stream
from tests.compare import rows_of


def arrivals(spark, tables_dir: str, table: str, ts: str, folder: str) -> str:
    """The test's own stream source: the table split into three time-ordered files."""
    read_table(spark, tables_dir, table).repartitionByRange(3, ts).write.parquet(folder)
    return folder


def sources(spark, tables_dir: str, run: str) -> AccrualSources:
    return AccrualSources(arrivals(spark, tables_dir, "receipt_footers", "closed_at", f"{run}/footers"),
                          arrivals(spark, tables_dir, "cheques", "operated_at", f"{run}/cheques"),
                          read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


def batch_totals(spark, tables_dir: str) -> set:
    both = (receipt_totals_full(read_receipt_tables(spark, tables_dir))
            .unionByName(cheque_totals_full(read_cheque_tables(spark, tables_dir))))
    return set(rows_of(both.groupBy("shop_id", "card_id").agg(F.sum("amount").cast("decimal(28,5)"))))


def test_streamed_accruals_equal_the_batch_totals(spark, tiny):
    run = new_run_dir(spark, "stream-test")
    store = run_accruals(spark, sources(spark, tiny, run), run, max_files_per_trigger=1)
    assert set(rows_of(accrual_totals(store))) == batch_totals(spark, tiny)


def test_a_restarted_stream_counts_nothing_twice(spark, tiny):
    run = new_run_dir(spark, "stream-restart-test")
    src = sources(spark, tiny, run)
    run_accruals(spark, src, run, max_files_per_trigger=1, halt_after_batch=0)
    store = run_accruals(spark, src, run, max_files_per_trigger=1)
    assert set(rows_of(accrual_totals(store))) == batch_totals(spark, tiny)


def test_tier_stream_awards_every_card_above_the_threshold(spark, tiny):
    run = new_run_dir(spark, "tier-stream-test")
    ledger_dir = arrivals(spark, tiny, "ledger", "batch_ts", f"{run}/ledger")
    tiers = run_tier_stream(spark, ledger_dir, read_table(spark, tiny, "tiers"), run, max_files_per_trigger=1,
                            halt_after_batch=0)
    got = {r["card_id"]: r["percent"] for r in tiers.collect()}
    balances = (read_table(spark, tiny, "ledger").filter(F.col("card_id").isNotNull())
                .groupBy("card_id").agg(F.sum("amount").alias("b")).collect())
    for row in balances:
        if row["b"] > rules.TIER_THRESHOLD:
            assert got[row["card_id"]] == rules.TIER_PERCENT
    assert tiers.count() == tiers.select("card_id").distinct().count()
