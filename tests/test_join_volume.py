"""Joins over long histories: what is dropped early, and what is computed only once."""

from __future__ import annotations

from datetime import datetime

import pytest

from cardmill.operators.cheques import discounted_line_values
from cardmill.operators.receipts import receipt_rows
from cardmill.plans import cycle, reports, streams
from cardmill.schemas import RECEIPT_DISCOUNTS, RECEIPT_FOOTERS, RECEIPT_HEADERS, RECEIPT_SUBTOTALS
from cardmill.session import new_run_dir
from cardmill.sources.tables import ReceiptTables, read_table
from cardmill.streaming.accruals import receipts_for_batch
from tests.test_cases import cheque_case


@pytest.fixture
def no_broadcasts(spark):
    """Joins as over tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_backfill_shuffles_closings_but_not_the_tables_they_join(spark, tiny, no_broadcasts):
    sources = streams._sources(spark, tiny, new_run_dir(spark, "by-key-test"))
    assert shuffles(receipt_rows(sources.receipts_for(read_table(spark, tiny, "receipt_footers")))) == 1
    # Cheques once, then their lines to meet the discounts.
    cheques = read_table(spark, tiny, "cheques")
    assert shuffles(discounted_line_values(sources.cheques_for(cheques), cheques)) == 2


def test_lines_meet_their_discounts_before_the_cheques(spark):
    plan = discounted_line_values(cheque_case(spark))._jdf.queryExecution().optimizedPlan().toString()
    first_join = [line for line in plan.splitlines() if "Join Inner" in line][-1]
    assert "line_id" in first_join


def test_the_cost_of_the_discount_joins_the_source_tables_once(spark, tiny):
    files = reports.tier_discount_cost(spark, tiny).inputFiles()
    assert files and not any(tiny in file for file in files)


def test_a_till_whose_clock_is_off_does_not_bring_the_whole_history_into_a_batch(spark):
    ids = range(0, 1_000_000, 1000)
    closings = [(1, 1, i, 0, datetime(2026, 1, 1)) for i in (0, 1000, 999_000)]
    tables = ReceiptTables(
        spark.createDataFrame([(1, 1, i, 0) for i in ids], RECEIPT_HEADERS),
        spark.createDataFrame([(1, 1, i, None) for i in ids], RECEIPT_SUBTOTALS),
        spark.createDataFrame([], RECEIPT_FOOTERS),
        spark.createDataFrame([(1, 1, i, "card", 0) for i in ids], RECEIPT_DISCOUNTS))
    cut = receipts_for_batch(tables, spark.createDataFrame(closings, RECEIPT_FOOTERS))
    for part in (cut.headers, cut.subtotals, cut.discounts):
        kept = {row["receipt_id"] for row in part.collect()}
        assert {0, 1000, 999_000} <= kept
        assert len(kept) < 20


def test_a_rerun_cycle_takes_over_what_the_stopped_one_extracted(spark, tiny, monkeypatch):
    extracts = []
    extract = cycle.extract_entries
    monkeypatch.setattr(cycle, "extract_entries", lambda *args, **kwargs: extracts.append(args) or extract(*args, **kwargs))
    cycle.sync_cycle_restart(spark, tiny)
    # Once for the cycle stopped three times, once for the cycle repeated after its commit.
    assert len(extracts) == 2
