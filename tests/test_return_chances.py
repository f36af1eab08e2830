"""Chances of a card's return: accuracy on a later quarter, no look ahead, and odd inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardmill.operators.returning import card_return_chances
from cardmill.plans import reports

AS_OF, END = datetime(2026, 4, 1), datetime(2026, 7, 1)
EVENTS = "card_id string, at timestamp_ntz"


def chances(df) -> dict[str, float]:
    rows = df.collect()
    assert len({r["card_id"] for r in rows}) == len(rows)
    return {r["card_id"]: r["chance"] for r in rows}


def test_better_than_the_overall_share_and_blind_to_the_future(spark, sf001):
    events = reports._events(spark, sf001).where("card_id is not null").select("card_id", "at").cache()
    got = chances(card_return_chances(events, AS_OF))
    assert got == pytest.approx(chances(card_return_chances(events.where(F.col("at") < AS_OF), AS_OF)), abs=2e-6)
    seen = {r["card_id"] for r in events.where(F.col("at") < AS_OF).select("card_id").distinct().collect()}
    back = {r["card_id"] for r in events.where((F.col("at") >= AS_OF) & (F.col("at") < END)).select("card_id").distinct().collect()}
    assert set(got) == seen and all(0 <= x <= 1 for x in got.values())
    share = len(seen & back) / len(seen)
    error = sum((x - (card in back)) ** 2 for card, x in got.items()) / len(got)
    assert error <= 0.9 * share * (1 - share), (error, share)


def test_regular_cards_are_likelier_than_lapsed_ones(spark):
    rows = [(f"weekly-{i}", AS_OF - timedelta(days=7 * week + i % 7 + 1)) for i in range(40) for week in range(60)]
    rows += [(f"lapsed-{i}", AS_OF - timedelta(days=300 + i)) for i in range(40)] + [(None, AS_OF - timedelta(days=1))]
    got = chances(card_return_chances(spark.createDataFrame(rows, EVENTS), AS_OF))
    assert len(got) == 80
    assert min(x for card, x in got.items() if card.startswith("weekly")) > 0.9
    assert max(x for card, x in got.items() if card.startswith("lapsed")) < 0.1


def test_without_a_past(spark):
    assert chances(card_return_chances(spark.createDataFrame([], EVENTS), AS_OF)) == {}
    new = [("a", AS_OF - timedelta(days=1)), ("a", AS_OF - timedelta(days=1)), ("late", AS_OF)]
    assert chances(card_return_chances(spark.createDataFrame(new, EVENTS), AS_OF)) == {"a": 0.5}
