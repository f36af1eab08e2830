"""Approximate reports against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from cardmill.operators.cheques import CHEQUE_ROWS_SQL
from cardmill.operators.receipts import RECEIPT_ROWS_SQL
from cardmill.plans import reports
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_cards_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, exact = duck(tables, f"""
        SELECT shop_id, COUNT(DISTINCT card_id) FROM (
          SELECT shop_id, card_id FROM ({RECEIPT_ROWS_SQL}) r
          UNION ALL SELECT shop_id, card_id FROM ({CHEQUE_ROWS_SQL}) c) t GROUP BY shop_id""")
    got = {r["shop_id"]: r["approx_cards"] for r in reports.approx_distinct_cards_per_shop(spark, tables).collect()}
    assert set(got) == {shop for shop, _ in exact}
    for shop, count in exact:
        assert abs(got[shop] - count) <= 0.05 * count, (shop, got[shop], count)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_balance_percentiles_hit_a_balance_near_their_rank(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, rows = duck(tables, "SELECT SUM(amount) FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id ORDER BY 1")
    balances = [float(r[0]) for r in rows]
    n = len(balances)
    got = {r["percentile"]: r["balance"] for r in reports.approx_balance_percentiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, value in got.items():
        target = math.ceil(p * n)
        positions = [i + 1 for i, b in enumerate(balances) if math.isclose(b, value, rel_tol=1e-12, abs_tol=1e-9)]
        assert positions, (p, value)
        assert min(abs(pos - target) for pos in positions) <= 0.01 * n, (p, value, positions[:3], target)
