"""Replayed days: one pass over ledger, balances and tiers leaves the state that separate cycles leave."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from cardmill import rules
from cardmill.plans import cycle
from cardmill.schemas import TABLES
from cardmill.session import new_run_dir
from tests.compare import rows_of

START = datetime(2026, 6, 1)
DAYS = [START + timedelta(days=day) for day in range(4)]


def at(days: float) -> datetime:
    return START + timedelta(days=days)


def shop(shop_id, snapshot, synced, compact_days, delta_hours, source_type, status=1):
    return (shop_id, f"pos-{shop_id}", 3306, "pos", snapshot or rules.NEVER, synced or rules.NEVER, compact_days, delta_hours, source_type, status)


def made_up_tables(spark) -> str:
    """Shops of every kind with a few receipts and cheques before, between and exactly on the days' cycles."""
    shops = [shop(1, None, None, 1, 24, 1), shop(2, at(-9), at(-1.5), 2, 48, 1), shop(3, at(-0.5), at(-0.5), 30, 24, 2),
             shop(4, None, at(-3), 1, 24, 2), shop(5, at(-9), at(-9), 1, 1, 1, status=0), shop(6, at(-9), at(-9), 1, 1, 3),
             shop(7, at(-20), at(1.5), 1, 0, 1, status=4), shop(8, None, None, 7, 24, 2), shop(9, at(-2), at(-3), 1, 24, 2, status=7)]
    times = [-40, -3, -1.5, -1, -0.5, 0, 0.25, 1, 1.5, 1.75, 2, 2.5, 3, 3.25]
    receipts = [(s, 1, n, t) for s in (1, 2, 5, 6, 7) for n, t in enumerate(times)]
    cheques = [(s, n, t) for s in (3, 5, 8, 9) for n, t in enumerate(times)]
    # Card A passes the threshold in the third cycle and falls below it in the fourth.
    rows = {
        "shops": shops,
        "receipt_headers": [(s, till, n, 1 if t > 2 else 0) for s, till, n, t in receipts],
        "receipt_subtotals": [(s, till, n, None if n == 3 else Decimal(100 * n + s)) for s, till, n, _ in receipts],
        "receipt_footers": [(s, till, n, 0, at(t)) for s, till, n, t in receipts],
        "receipt_discounts": [(s, till, n, card, 0) for s, till, n, _ in receipts for card in ("A", "B" if n % 2 else "A", None)],
        "cheques": [(s, n, at(t)) for s, n, t in cheques],
        "cheque_lines": [(s, n, n, Decimal("10.55"), Decimal("1.5")) for s, n, _ in cheques],
        "line_discounts": [(s, n, ref) for s, n, _ in cheques for ref in (n % 3, n % 3, 9)],
        "cards": [(s, ref, card, percent) for s in (3, 5, 8, 9) for ref, card, percent in ((0, "A", 3), (1, "A", 5), (2, None, 3))],
        "ledger": [(card, amount, s, at(t)) for s in range(1, 11) for t in (-8, -2, 0) for card, amount in (
            ("A", Decimal(9_988_500 if (s, t) == (10, 0) else 1)), ("C", Decimal(500_000)), (None, Decimal("2.5")), ("D", None))],
        "tiers": [("A", 3, at(-5)), ("B", 3, at(-5)), ("C", 3, at(-5))],
    }
    folder = new_run_dir(spark, "replay-tables")
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_replay_writes_the_ledger_once_and_leaves_the_state_of_separate_cycles(spark, monkeypatch):
    tables = made_up_tables(spark)
    separate = cycle.SyncState(spark, new_run_dir(spark, "replay-separate"), tables)
    for day in DAYS:
        cycle.run_sync_cycle(spark, separate, tables, day)
    assert {r["card_id"]: r["updated_at"] for r in separate.tiers().collect()}["A"] == DAYS[2]

    written = []
    write = cycle.write_by_shop
    monkeypatch.setattr(cycle, "write_by_shop", lambda df, path: (written.append(path), write(df, path)))
    balances = cycle.replay_cycles(spark, tables, DAYS[0], DAYS[-1])
    assert balances.count() > 0 and len(written) == 1
    folder = written[0].removesuffix("/ledger")
    paths = {name: f"{folder}/{name}" for name in separate.current()}
    for name in ("ledger", "shops", "tiers", "balances", "outcomes"):
        read = getattr(separate, name)
        assert sorted(rows_of(read(paths)), key=repr) == sorted(rows_of(read()), key=repr), name
