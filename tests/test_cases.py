"""Hand-written cases with small made-up rows: receipts, cheques, compaction, tiers, freshness, time of day."""

from __future__ import annotations

from datetime import datetime, time
from decimal import Decimal

from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.operators.cheques import cheque_totals_delta, cheque_totals_full
from cardmill.operators.compaction import compact_ledger
from cardmill.operators.ledger import rollup_deltas
from cardmill.operators.quality import card_spelling_variants
from cardmill.operators.receipts import receipt_totals_delta, receipt_totals_full
from cardmill.operators.registry import shop_freshness
from cardmill.operators.tiers import tier_award
from cardmill.functions import within_daily_range
from cardmill.sources.tables import ChequeTables, ReceiptTables

D = Decimal


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0, month: int = 6, year: int = 2014) -> datetime:
    return datetime(year, month, day, hour, minute, second)


def shops_row(shop_id, last_total_sync=None, last_sync=None, compact_days=7, delta_hours=24, source_type=1,
              status=1):
    return (shop_id, "host", 1, "db", last_total_sync, last_sync, compact_days, delta_hours, source_type, status)


def totals(df):
    return sorted((r["card_id"], r["amount"]) for r in df.collect())


def receipt_case(spark) -> ReceiptTables:
    # Made up for the test: one shop, receipts on two tills, every rule of the receipt layout.
    rows = [  # till, receipt, type, amount, result, closed hour, discount cards
        (1, 1, 0, "100", 0, 10, ["A"]), (2, 1, 5, "50", 0, 11, ["A"]), (1, 2, 1, "30", 0, 12, ["A"]),
        (1, 3, 8, "20", 0, 13, ["B", "B"]), (1, 4, 0, "10", 0, 14, ["A", "B"]), (1, 5, 2, "999", 0, 15, ["A"]),
        (1, 6, 0, "999", 1, 15, ["A"]), (1, 7, 0, "999", 0, 15, ["A!"]), (1, 8, 0, "999", 0, 15, [None]),
        (1, 9, 0, "999", None, None, ["A"]), (1, 10, 4, "5", 0, 16, ["C"]), (1, 11, 9, "6", 0, 16, ["C"]),
        (1, 12, 10, "7", 0, 16, ["C"]),
    ]
    headers = [(42, t, r, ty) for t, r, ty, *_ in rows]
    subtotals = [(42, t, r, D(a)) for t, r, _, a, *_ in rows]
    footers = [(42, t, r, res, at(1, h)) for t, r, _, _, res, h, _ in rows if h is not None]
    discounts = [(42, t, r, (c or "")[:1] or None, 1 if c and c.endswith("!") else 0)
                 for t, r, *_, cards in rows for c in cards]
    return ReceiptTables(
        spark.createDataFrame(headers, schemas.RECEIPT_HEADERS),
        spark.createDataFrame(subtotals, schemas.RECEIPT_SUBTOTALS),
        spark.createDataFrame(footers, schemas.RECEIPT_FOOTERS),
        spark.createDataFrame(discounts, schemas.RECEIPT_DISCOUNTS),
    )


def test_receipt_totals_full(spark):
    assert totals(receipt_totals_full(receipt_case(spark))) == [("A", D(130)), ("B", D(50)), ("C", D(-18))]


def test_receipt_windows(spark):
    tables = receipt_case(spark)

    def window(start, end, closed):
        shops = spark.createDataFrame([shops_row(42, at(1), start)], schemas.SHOPS)
        return totals(receipt_totals_delta(tables, shops, end, closed))

    assert window(at(1, 10), at(1, 12), "both") == [("A", D(120))]
    assert window(at(1, 12), at(1, 14), "both") == [("A", D(-20)), ("B", D(50))]
    assert window(at(1, 12), at(1, 14), "right") == [("A", D(10)), ("B", D(50))]


def cheque_case(spark) -> ChequeTables:
    # Made up for the test: one shop, two cheques, a barcode under two percents, a card without barcode.
    cards = [(12, 1, "A", 3), (12, 2, "A", 5), (12, 3, "B", 3), (12, 4, None, 3)]
    cheques = [(12, 1, at(1, 10)), (12, 2, at(1, 12))]
    lines = [(12, 1, 1, D("10.50"), D("1.5")), (12, 2, 1, D("4.00"), D("1")), (12, 3, 1, D("99.00"), D("1")),
             (12, 4, 2, D("2.25"), D("2")), (12, 5, 2, D("10.70"), D("-1")), (12, 6, 2, D("1.99"), D("1"))]
    discounts = [(12, 1, 1), (12, 2, 2), (12, 4, 3), (12, 4, 3), (12, 5, 3), (12, 6, 4)]
    return ChequeTables(
        spark.createDataFrame(cheques, schemas.CHEQUES),
        spark.createDataFrame(lines, schemas.CHEQUE_LINES),
        spark.createDataFrame(discounts, schemas.LINE_DISCOUNTS),
        spark.createDataFrame(cards, schemas.CARDS),
    )


def _sorted(values):
    return sorted(values, key=lambda v: (v[0] is None, v[0] or "", v[1]))


def test_cheque_totals(spark):
    tables = cheque_case(spark)
    full = _sorted((r["card_id"], r["amount"]) for r in cheque_totals_full(tables).collect())
    assert full == [("A", D("4.00")), ("A", D("15.75")), ("B", D("-1.70")), (None, D("1.99"))]
    shops = spark.createDataFrame([shops_row(12, at(1), at(1, 9), source_type=2)], schemas.SHOPS)
    delta = _sorted((r["card_id"], r["amount"]) for r in cheque_totals_delta(tables, shops, at(1, 13)).collect())
    assert delta == [("A", 4), ("A", 15), ("B", -1), (None, 1)]


def ledger_case(spark, extra=()):
    # Made up for the test: shop 42 with entries before, between and after its watermarks; shop 12 untouched.
    rows = [("A", D(100), 42, at(1)), ("A", D(20), 42, at(2)), ("A", D(-5), 42, at(3)), ("B", D(7), 42, at(3)),
            ("A", D(1000), 12, at(2)), *extra]
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_rollup_deltas(spark):
    shops = spark.createDataFrame([shops_row(42, at(1), at(3))], schemas.SHOPS)
    got = sorted((r["card_id"], r["amount"], r["batch_ts"]) for r in rollup_deltas(ledger_case(spark), shops).collect())
    assert got == [("A", D(15), at(3, 0, 0, 1)), ("B", D(7), at(3, 0, 0, 1))]


def test_compaction_keeps_later_entries_and_other_shops(spark):
    shops = spark.createDataFrame([shops_row(42, at(1), at(3), compact_days=1), shops_row(12, None, None)],
                                  schemas.SHOPS)
    result = compact_ledger(ledger_case(spark, [("A", D(1), 42, at(4))]), shops, at(10))
    got = sorted((r["card_id"], r["amount"], r["shop_id"], r["batch_ts"]) for r in result.ledger.collect())
    assert got == [("A", D(1), 42, at(4)), ("A", D(115), 42, at(3, 0, 0, 2)), ("A", D(1000), 12, at(2)),
                   ("B", D(7), 42, at(3, 0, 0, 2))]
    registry = {r["shop_id"]: r for r in result.shops.collect()}
    assert (registry[42]["last_sync"], registry[42]["last_total_sync"], registry[42]["status"]) == (
        at(3, 0, 0, 2), at(3, 0, 0, 2), 1)
    assert registry[12]["last_sync"] is None


def test_tier_award(spark):
    # Made up for the test: balances around the threshold, and tiers above, below and at the award.
    as_of = datetime(2026, 7, 1)
    ledger = spark.createDataFrame([
        ("A", D("9999999"), 42, at(1)), ("B", D("9999999.01"), 42, at(1)), ("C", D("6000000"), 42, at(1)),
        ("C", D("4000000"), 12, at(1)), ("D", D("10000000"), 42, at(1)), ("E", D("10000000"), 42, at(1)),
        ("E", D("-1"), 12, at(2)), (None, D("99999999"), 42, at(1))], schemas.LEDGER)
    old = datetime(2020, 1, 1)
    tiers = spark.createDataFrame([("C", 3, old), ("D", 10, old), ("E", 5, old)], schemas.TIERS)
    got = {r["card_id"]: (r["percent"], r["updated_at"]) for r in tier_award(ledger, tiers, as_of).collect()}
    assert got == {"B": (5, as_of), "C": (5, as_of), "D": (5, as_of), "E": (5, old)}


def test_freshness(spark):
    as_of = datetime(2026, 7, 1)
    rows = [shops_row(1, None, None),
            shops_row(2, datetime(2026, 6, 24, 0, 0, 1), datetime(2026, 6, 30, 0, 0, 1)),
            shops_row(3, datetime(2026, 6, 24, 0, 0, 1), datetime(2026, 6, 30)),
            shops_row(4, datetime(2026, 6, 24), datetime(2026, 6, 30, 23))]
    got = {r["shop_id"]: (r["needs_full"], r["needs_delta"], r["needs_compaction"])
           for r in shop_freshness(spark.createDataFrame(rows, schemas.SHOPS), as_of).collect()}
    assert got == {1: (True, True, True), 2: (False, False, False), 3: (False, True, False),
                   4: (False, False, True)}


def test_time_of_day(spark):
    times = [time(8, 59, 59), time(9), time(17), time(17, 0, 1), time(21, 59, 59), time(22), time(0), time(6),
             time(6, 0, 1)]
    df = spark.createDataFrame([(datetime.combine(datetime(2026, 1, 5), t),) for t in times],
                               "ts timestamp_ntz")

    def kept(start, end):
        return sorted(r["ts"].time() for r in df.filter(within_daily_range(F.col("ts"), start, end)).collect())

    assert kept(time(9), time(17)) == [time(9), time(17)]
    assert kept(time(22), time(6)) == [time(0), time(6), time(22)]
    assert kept(time(8), time(8)) == sorted(times)


def test_card_spelling_variants(spark):
    # Made up for the test: one card under four spellings, and a card written one way only.
    ledger = spark.createDataFrame([
        ("M123", D(1), 1, at(1)), ("m123", D(2), 1, at(1)), ("M123 ", D(3), 2, at(1)), ("M123\u00a0", D(4), 2, at(1)),
        ("M123", D(5), 3, at(2)), ("0042", D(9), 1, at(1)), (None, D(7), 1, at(1))], schemas.LEDGER)
    got = sorted((r["normalized_id"], r["card_id"], r["balance"], r["spellings"])
                 for r in card_spelling_variants(ledger).collect())
    assert got == [("M123", "M123", D(6), 4), ("M123", "M123 ", D(3), 4), ("M123", "M123\u00a0", D(4), 4),
                   ("M123", "m123", D(2), 4)]


def test_very_long_periods_are_not_due(spark):
    shops = spark.createDataFrame([shops_row(1, at(1), at(1), compact_days=36_500, delta_hours=2_000_000)], schemas.SHOPS)
    row = shop_freshness(shops, at(2)).first()
    assert (row["needs_full"], row["needs_delta"], row["needs_compaction"]) == (False, False, False)


def test_sketch_counts_small_shops_exactly(spark):
    """Made-up shops of 19 cards: one collision would already be off by more than 5%."""
    rows = spark.range(2000 * 19).selectExpr("cast(id % 2000 as int) as shop_id", "cast(id as string) as card_id")
    off = rows.groupBy("shop_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_id", F.lit(14))).alias("n")).filter("n != 19")
    assert off.count() == 0
