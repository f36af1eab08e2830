"""Households, discounts in force, trips, downtime, spend shifts and card counts against plain computations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cardmill.operators import as_of, downtime, households, shifts, trips

START = datetime(2025, 3, 1)
EVENTS = "shop_id int, card_id string, closing long, at timestamp_ntz, value decimal(38,5)"


def test_households_equal_a_plain_search(spark):
    draw = random.Random(8)
    used = [(i, f"c{draw.randrange(400):03}") for i in range(300) for _ in range(draw.randint(1, 3))]
    used += [(1000 + i, f"c{i:03}") for i in range(200)] + [(1000 + i, "house") for i in range(200)]  # one card on many receipts
    used += [(2000, f"d{i:02}") for i in range(12)] + [(2001, "d00"), (2001, "e")]  # too many cards on one receipt
    used += [(2002 + i, f"f{i + j}") for i in range(60) for j in (0, 1)]  # a long chain
    used += [(2002, "f0"), (3000, None), (3000, "alone")]
    events = spark.createDataFrame([(1, card, closing, START, None) for closing, card in used], EVENTS)

    others, on = defaultdict(set), defaultdict(set)
    for closing, card in used:
        on[closing].add(card)
    for cards in on.values():
        for card in cards - {None}:
            others[card] |= cards - {card, None}
    few = {card: {x for x in linked if len(others[x]) <= 10} for card, linked in others.items() if len(linked) <= 10}
    want = {}
    for card in sorted(card for card, linked in few.items() if linked):
        if card not in want:
            group, left = {card}, [card]
            while left:
                new = few[left.pop()] - group
                group |= new
                left += new
            want |= {member: (card, len(group)) for member in group}
    assert {r["card_id"]: (r["household"], r["cards"]) for r in households.card_households(events).collect()} == want
    assert households.card_households(events.limit(0)).count() == 0


def test_as_of_join_equals_a_plain_lookup(spark):
    draw = random.Random(9)
    time = lambda: START + timedelta(hours=draw.randrange(24 * 20))
    events = [(draw.choice(["hot", "hot", "a", "b", "never", None]), time(), i) for i in range(500)]
    changes = [(draw.choice(["hot", "a", "b", "unused"]), time(), draw.randint(1, 99), rank) for rank in range(60)]
    changes += [("hot", datetime(2025, 3, 5), 7, 100), ("hot", datetime(2025, 3, 5), 8, 101)]
    events += [("hot", datetime(2025, 3, 5), 1000), ("hot", datetime(2025, 3, 4, 23, 59, 59), 1001)]
    found = as_of.as_of_join(spark.createDataFrame(events, "card_id string, at timestamp_ntz, id int"),
                             spark.createDataFrame(changes, "card_id string, at timestamp_ntz, percent int, rank int"), "card_id", "at", "percent")
    want = {i: max(((t, rank, percent) for key, t, percent, rank in changes if key == card and t <= at), default=(0, 0, None))[2]
            for card, at, i in events}
    assert {r["id"]: r["percent"] for r in found.collect()} == want
    assert found.columns == ["card_id", "at", "id", "percent"]


def test_trip_parts_can_be_summed_in_any_portions(spark):
    draw = random.Random(10)
    rows = [(draw.randint(1, 3), draw.choice(["hot", "hot", "a", "b"]), i, START + timedelta(minutes=30 * draw.randrange(900)), 1) for i in range(700)]
    rows += [(1, "exact", 1000 + i, START + timedelta(hours=2 * i), 1) for i in range(4)] + [(2, "exact", 1010, START + timedelta(hours=8, seconds=1), 1)]
    rows += [rows[0], (1, None, 2000, START, 1)]  # a purchase with two discount rows, and one without a card
    want = []
    for card in ("hot", "a", "b", "exact"):
        trip = []
        for row in [*sorted((r for r in rows if r[1] == card), key=lambda r: r[3]), None]:
            if trip and (row is None or row[3] > trip[-1][3] + timedelta(hours=2)):
                want.append((card, trip[0][3], trip[-1][3], len({r[2] for r in trip}), len({r[0] for r in trip}), len(trip)))
                trip = []
            trip.append(row)
    events = spark.createDataFrame([(*row[:4], None) for row in rows], EVENTS).withColumn("value", trips.F.lit(1))
    whole = trips.trip_parts(events)
    portions = [trips.trip_parts(events.filter(f"closing % 3 = {i}")) for i in (2, 0, 1)]
    for parts in (whole, portions[0].unionAll(portions[1]).unionAll(portions[2])):
        assert sorted(tuple(r) for r in trips.merged_trips(parts).collect()) == sorted(want)


def test_downtime_equals_following_the_log(spark):
    draw = random.Random(11)
    kinds = [*downtime.FAILURES, *downtime.SUCCESSES, "step_started", "nothing_due", "STEP_FAILED"]
    log = [(draw.randint(1, 5), draw.choice(kinds), START + timedelta(minutes=draw.randrange(300))) for _ in range(400)]
    log += log[:50]
    want = set()
    for shop in range(1, 6):
        down, failures = None, 0
        for at in sorted({t for s, _, t in log if s == shop}):
            events = {event for s, event, t in log if s == shop and t == at}
            if failed := events & set(downtime.FAILURES):
                down, failures = down or at, failures + len(failed)
            elif down and events & set(downtime.SUCCESSES):
                want.add((shop, down, at, failures))
                down, failures = None, 0
        if down:
            want.add((shop, down, None, failures))
    assert {tuple(r) for r in downtime.shop_downtime(spark.createDataFrame(log, "shop_id int, event string, at timestamp_ntz")).collect()} == want


def test_best_cuts_equal_trying_all():
    draw = np.random.default_rng(12)

    def every_way(n: int, shortest: int):
        yield [0]
        for last in range(shortest, n - shortest + 1):
            yield from ([*way, last] for way in every_way(last, shortest))

    for n in (3, 9, 14):
        for _ in range(20):
            series = draw.integers(0, 4, n) + 3.0 * (np.arange(n) > draw.integers(0, n))
            price = float(draw.choice([0.5, 2]))
            spread = lambda begins: sum(((x - x.mean()) ** 2).sum() for x in np.split(series, begins[1:]))
            total = lambda begins: round(spread(begins) + price * series.var() * (len(begins) - 1), 6)
            found = shifts.best_cuts(series, 3, price)
            assert (total(found), len(found)) == min((total(begins), len(begins)) for begins in every_way(n, 3))


def test_planted_shifts_are_found_and_steady_shops_have_none(spark):
    draw = random.Random(13)
    rows = []
    for day in range(912):
        at = datetime(2024, 1, 1, 12) + timedelta(days=day)
        rows.append((1, "a", day, at, draw.uniform(90, 110) * (1 if day < 300 else 2 if day < 700 else 0.5)))
        rows += [(2, "a", day, at, draw.uniform(90, 110)), (3, "a", day, at, 5.0)]
    rows += [(1, "a", 9999, datetime(2030, 1, 1), 1e6), (4, "a", 9998, datetime(2023, 1, 1), 1.0), (5, "a", 9997, datetime(2024, 5, 5), 3.0)]
    events = spark.createDataFrame(rows, EVENTS.replace("decimal(38,5)", "double"))
    found = defaultdict(list)
    for row in shifts.shop_spend_shifts(events).collect():
        found[row["shop_id"]].append((row["first_day"], row["last_day"]))
    cuts = [date(2024, 1, 1) + timedelta(days=x) for x in (0, 300, 700, 912)]
    assert sorted(found[1]) == [(a, b - timedelta(days=1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    assert all(found[shop] == [(cuts[0], cuts[-1] - timedelta(days=1))] for shop in (2, 3, 5)) and 4 not in found
    thrice = shifts.shop_spend_shifts(events.withColumn("value", 3 * events["value"]))
    assert {(r["shop_id"], r["first_day"]) for r in thrice.collect()} == {(shop, first) for shop, rows in found.items() for first, _ in rows}
