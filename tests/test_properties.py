"""Laws the jobs must keep whatever the data: sums preserved, deltas chaining, repeatability."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmill.operators.compaction import compact_ledger
from cardmill.operators.ledger import card_balances, shop_card_balances
from cardmill.operators.receipts import receipt_totals_delta, receipt_totals_full
from cardmill.operators.registry import for_shops
from cardmill.plans.cycle import SyncState, run_sync_cycle
from cardmill.session import new_run_dir
from cardmill.sources.registry import read_shops_table
from cardmill.sources.tables import read_receipt_tables, read_table
from tests.compare import rows_of

AS_OF = datetime(2026, 7, 1)


def balances(df) -> set:
    return set(rows_of(shop_card_balances(df)))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_compaction_preserves_every_shop_card_balance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    ledger = read_table(spark, tables, "ledger")
    result = compact_ledger(ledger, read_shops_table(spark, tables), AS_OF)
    assert balances(result.ledger) == balances(ledger)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=900))
def test_right_closed_deltas_chain_to_the_full_extract(spark, tiny, days):
    tables = read_receipt_tables(spark, tiny)
    cut = datetime(2024, 1, 1) + timedelta(days=days)
    shops = read_shops_table(spark, tiny).withColumn("last_sync", F.lit(cut).cast("timestamp_ntz"))
    before = receipt_totals_full(tables, until_ts=cut)
    after = receipt_totals_delta(tables, shops, AS_OF, closed="right")
    registered = shops.select("shop_id")
    chained = shop_card_balances(for_shops(before, registered).unionByName(after)
                                 .withColumn("batch_ts", F.lit(AS_OF)))
    whole = shop_card_balances(for_shops(receipt_totals_full(tables, until_ts=AS_OF), registered)
                               .withColumn("batch_ts", F.lit(AS_OF)))
    assert set(rows_of(chained)) == set(rows_of(whole))


def test_all_shops_at_once_equal_each_shop_alone(spark, tiny):
    tables = read_receipt_tables(spark, tiny)
    together = set(rows_of(receipt_totals_full(tables)))
    shop_ids = [r["shop_id"] for r in tables.headers.select("shop_id").distinct().limit(3).collect()]
    for shop_id in shop_ids:
        alone = tables._replace(**{name: df.filter(F.col("shop_id") == shop_id)
                                   for name, df in tables._asdict().items()})
        assert set(rows_of(receipt_totals_full(alone))) == {r for r in together if r[0] == shop_id}


def test_repeating_a_cycle_with_the_same_as_of_changes_no_balance(spark, tiny):
    state = SyncState(spark, new_run_dir(spark, "repeat-cycle"), tiny)
    run_sync_cycle(spark, state, tiny, AS_OF)
    first = balances(state.ledger())
    first_rows = sorted(rows_of(state.ledger()), key=repr)
    run_sync_cycle(spark, state, tiny, AS_OF)
    assert balances(state.ledger()) == first
    assert sorted(rows_of(state.ledger()), key=repr) == first_rows


def test_kept_balances_equal_the_ledger_after_several_cycles(spark, odd):
    state = SyncState(spark, new_run_dir(spark, "balances-cycles"), odd)
    for day in (1, 15, 30):
        run_sync_cycle(spark, state, odd, datetime(2026, 6, day))
    kept = dict(rows_of(state.balances()))
    summed = dict(rows_of(card_balances(state.ledger())))
    # A card whose entries were all replaced stays in the kept table at zero.
    cards = kept.keys() | summed.keys()
    assert {c: kept.get(c, 0) for c in cards} == {c: summed.get(c, 0) for c in cards}
