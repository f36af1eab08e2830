"""The crash-safe store: exactly-once keyed appends and versions that only a commit makes current."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cardmill import schemas
from cardmill.operators.ledger import shop_card_balances
from cardmill.operators.registry import apply_sync_outcomes
from cardmill.plans.cycle import SyncState, replay_cycles, run_sync_cycle
from cardmill.plans.extracts import run_dump
from cardmill.plans.maintenance import RunHalted
from cardmill.session import new_run_dir
from cardmill.sources.landing import LandingArea, land_tables
from cardmill.sources.store import KeyedAppends, TableVersions
from cardmill.sources.tables import read_table
from tests.compare import rows_of
from tests.test_plans import plan_text

AS_OF = datetime(2026, 7, 1)


def batch(spark, amount: str):
    return spark.createDataFrame([("A", Decimal(amount), 1, AS_OF), (None, Decimal("1"), 2, AS_OF)], schemas.LEDGER)


def test_a_retried_append_adds_nothing(spark):
    store = KeyedAppends(spark, new_run_dir(spark, "store-test"))
    assert store.append(batch(spark, "5"), "b1")
    assert not store.append(batch(spark, "5"), "b1")
    assert store.append(batch(spark, "7"), "b2")
    assert sorted(rows_of(store.read()), key=repr) == sorted(
        rows_of(batch(spark, "5")) + rows_of(batch(spark, "7")), key=repr)


def test_an_uncommitted_version_is_not_current(spark):
    versions = TableVersions(spark, new_run_dir(spark, "versions-test"), "ledger")
    first = versions.write(batch(spark, "1"), "v1")
    versions.commit("v1", first)
    versions.write(batch(spark, "2"), "v2")
    assert sorted(rows_of(versions.read()), key=repr) == sorted(rows_of(batch(spark, "1")), key=repr)


@pytest.mark.parametrize("step", ["ledger", "shops", "tiers"])
def test_a_cycle_stopped_after_any_write_reruns_to_the_same_state(spark, tiny, step):
    whole = SyncState(spark, new_run_dir(spark, "cycle-whole"), tiny)
    run_sync_cycle(spark, whole, tiny, AS_OF)
    stopped = SyncState(spark, new_run_dir(spark, "cycle-stopped"), tiny)
    with pytest.raises(RunHalted):
        run_sync_cycle(spark, stopped, tiny, AS_OF, halt_after=step)
    assert stopped.current() == stopped.seed
    run_sync_cycle(spark, stopped, tiny, AS_OF)
    for read in ("ledger", "shops", "tiers"):
        assert sorted(rows_of(getattr(stopped, read)()), key=repr) == sorted(rows_of(getattr(whole, read)()), key=repr)


def test_one_shop_of_the_ledger_is_read_from_its_own_folder(spark, tiny):
    state = SyncState(spark, new_run_dir(spark, "cycle-pruning"), tiny)
    run_sync_cycle(spark, state, tiny, AS_OF)
    shop = state.ledger().filter("shop_id = 7")
    text = plan_text(shop)
    assert "PartitionFilters: [isnotnull(shop_id" in text and "card_id:string,amount:decimal(28,5),batch_ts:timestamp_ntz>" in text
    assert shop.count() > 0


def test_failed_shops_are_logged_and_left_alone(spark, tiny):
    """The written log, applied to the old registry, gives the new one; failed shops keep their entries."""
    state = SyncState(spark, new_run_dir(spark, "cycle-faults"), tiny)
    old_shops, old_ledger = state.shops(), state.ledger()
    faults = read_table(spark, tiny, "cycle_faults")
    run_sync_cycle(spark, state, tiny, AS_OF, faults=faults)
    log = state.outcomes()
    assert log.count() == log.select("shop_id", "event").distinct().count()
    assert sorted(rows_of(apply_sync_outcomes(old_shops, log)), key=repr) == sorted(rows_of(state.shops()), key=repr)
    gone = log.filter("event = 'unreachable'").select("shop_id")
    assert gone.count() > 0
    kept = [sorted(rows_of(ledger.join(gone, "shop_id", "left_semi")), key=repr) for ledger in (old_ledger, state.ledger())]
    assert kept[0] == kept[1]


def test_versions_are_numbered_and_the_highest_is_current(spark):
    """The order follows from the numbers alone, whatever the commits' keys and times."""
    versions = TableVersions(spark, new_run_dir(spark, "versions-order"), "ledger")
    for label, amount in (("z", "1"), ("m", "2"), ("a", "3")):
        versions.commit(label, versions.write(batch(spark, amount), label))
    assert versions.log.latest()[0] == 3 and [key for key, _ in versions.log.records()] == ["z", "m", "a"]
    assert sorted(rows_of(versions.read()), key=repr) == sorted(rows_of(batch(spark, "3")), key=repr)


def test_a_retried_dump_adds_nothing(spark, tiny):
    run = new_run_dir(spark, "dump-retry")
    store = KeyedAppends(spark, f"{run}/ledger", base=f"{tiny}/ledger.parquet")
    first = run_dump(spark, tiny, 1, "delta", AS_OF, run)
    after = store.read().count()
    assert after == spark.read.parquet(f"{tiny}/ledger.parquet").count() + first.count()
    run_dump(spark, tiny, 1, "delta", AS_OF, run)
    assert store.read().count() == after


def test_replayed_days_equal_separate_cycles(spark, tiny):
    days = [datetime(2026, 6, day) for day in (28, 29, 30)]
    state = SyncState(spark, new_run_dir(spark, "replay-test"), tiny)
    for day in days:
        run_sync_cycle(spark, state, tiny, day)
    assert sorted(rows_of(replay_cycles(spark, tiny, days[0], days[-1])), key=repr) == sorted(
        rows_of(shop_card_balances(state.ledger())), key=repr)


def test_a_landing_rerun_replaces_its_own_output(spark, tiny):
    area = LandingArea(spark, new_run_dir(spark, "landing-test"))
    first = sorted(rows_of(land_tables(spark, tiny, ("receipt_footers",), area)), key=repr)
    first_version = area.current("receipt_footers")
    second = sorted(rows_of(land_tables(spark, tiny, ("receipt_footers",), area)), key=repr)
    assert area.current("receipt_footers") != first_version
    assert first == second
    landed = area.landed("receipt_footers").count() + area.quarantine("receipt_footers").count()
    assert landed == spark.read.parquet(f"{tiny}/receipt_footers.parquet").count()
