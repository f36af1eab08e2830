"""Physical plans: no Python in the hot path, no cartesian products, filters and columns pushed to scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from cardmill.plans import reports
from cardmill.sources.ledger import read_ledger
from cardmill.sources.tables import table_path

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.receipt_totals_full, reports.receipt_totals_delta, reports.cheque_totals_full,
    reports.cheque_totals_delta, reports.earned_discount_cards, reports.threshold_crossing_dates,
    reports.cross_layout_card_spend, reports.edge_double_counts, reports.ledger_since_snapshot,
    reports.prune_deltas, reports.apply_sync_outcomes, reports.top_cards_by_balance,
], ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, tiny, job):
    text = plan_text(job(spark, tiny))
    assert not [op for op in FORBIDDEN if op in text]


def test_sync_window_bound_reaches_the_footer_scan(spark, tiny):
    text = plan_text(reports.in_sync_window(spark, tiny))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(closed_at), LessThanOrEqual(closed_at," in scan


def test_receipt_filters_reach_their_scans(spark, tiny):
    text = plan_text(reports.receipt_totals_full(spark, tiny))
    assert "EqualTo(deleted,0)" in text
    assert "IsNotNull(card_id)" in text
    assert "EqualTo(result,0)" in text
    assert "In(receipt_type, [0,1,10,4,5,8,9])" in text


def test_only_needed_columns_are_read(spark, tiny):
    text = plan_text(reports.card_balances(spark, tiny))
    assert "ReadSchema: struct<card_id:string,amount:decimal(28,5)>" in text


def test_registry_is_broadcast_not_shuffled_against_events(spark, tiny):
    text = plan_text(reports.receipt_totals_delta(spark, tiny))
    assert "BroadcastHashJoin" in text


def test_ledger_shop_filter_reaches_the_scan(spark, tiny):
    text = plan_text(read_ledger(spark, table_path(tiny, "ledger"), [7, 3]))
    assert "PushedFilters: [In(shop_id, [3,7])]" in text


@pytest.mark.parametrize("job", [reports.receipt_totals_delta, reports.cheque_totals_delta, reports.edge_double_counts],
                         ids=lambda j: j.__name__)
def test_closings_are_filtered_before_the_large_joins(spark, tiny, job):
    """The registry joins the closings by broadcast, and only then the other tables are shuffled in."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_text(job(spark, tiny)).split("\n\n")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth = {name: max(line.index(name) for line in tree if name in line) for name in ("BroadcastHashJoin", "SortMergeJoin")}
    assert depth["BroadcastHashJoin"] > depth["SortMergeJoin"]
