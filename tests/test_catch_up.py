"""Catch-ups of late arrivals and merged card spellings, on small made-up rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from cardmill import schemas
from cardmill.plans.maintenance import run_card_merge
from cardmill.session import new_run_dir
from cardmill.sources.store import TableVersions
from tests.compare import rows_of

JUNE, JULY, AUGUST = (datetime(2026, month, 1) for month in (6, 7, 8))


def test_merged_cards_share_tier_and_balance_and_stay_merged(spark):
    half = Decimal(5_000_000)
    ledger = spark.createDataFrame([("ab1", half, 1, JUNE), ("\u00a0AB1 ", half, 2, JUNE), ("\u00e4b", half, 1, JUNE), (None, half * 3, 1, JUNE), ("  ", half, 1, JUNE)], schemas.LEDGER)
    tiers = spark.createDataFrame([("Ab1", 3, JULY), ("c", 2, JUNE), (" C", 4, JUNE), ("C ", 9, datetime(2026, 5, 1))], schemas.TIERS)
    run = new_run_dir(spark, "merge-test")
    new_ledger, new_tiers = TableVersions(spark, f"{run}/ledger", "ledger", by_shop=True), TableVersions(spark, f"{run}/tiers", "tiers")
    for _ in range(2):
        run_card_merge(ledger, tiers, new_ledger, new_tiers, JULY)
        ledger, tiers = new_ledger.read(), new_tiers.read()
        assert Counter(r["card_id"] for r in ledger.collect()) == {"": 1, "AB1": 2, None: 1, "\u00e4B": 1}
        assert sorted(rows_of(tiers)) == [("AB1", 5, JULY), ("C", 4, JUNE)]
