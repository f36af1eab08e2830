"""Households: cards that belong together because they are used on the same purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.card_use import EVENTS_SQL
from cardmill.operators.registry import bounded_broadcast
from cardmill.session import scratch_root

MOST_LINKS = 10  # a card seen with more others belongs to a house or a company


def shared_purchases(events: DataFrame, most_links: int = MOST_LINKS) -> tuple[DataFrame, DataFrame]:
    """Links between cards used on one purchase (a < b), and the cards with more than most_links links.

    A purchase with more cards than that links each of them to too many others, so its
    cards are listed without forming pairs.
    """
    seen = _written(events.filter(F.col("card_id").isNotNull()).select("shop_id", "closing", "card_id").distinct())
    sizes = seen.groupBy("shop_id", "closing").agg(F.count(F.lit(1)).alias("cards")).filter("cards > 1")
    shared = seen.join(sizes, ["shop_id", "closing"])
    few = shared.filter(F.col("cards") <= most_links + 1)
    links = _written(few.withColumnRenamed("card_id", "a").join(few.withColumnRenamed("card_id", "b"), ["shop_id", "closing"])
                     .filter("a < b").select("a", "b").distinct())
    degrees = links.select("a").unionAll(links.select("b")).groupBy("a").agg(F.count(F.lit(1)).alias("links"))
    busy = degrees.filter(F.col("links") > most_links).select(F.col("a").alias("card_id"))
    return links, busy.unionAll(shared.filter(F.col("cards") > most_links + 1).select("card_id")).distinct()


def card_households(events: DataFrame, most_links: int = MOST_LINKS) -> DataFrame:
    """Per linked card its household, named after the smallest card id in it, and the household's size."""
    links, busy = shared_purchases(events, most_links)
    # Few cards are busy, but a busy one has many links, so it should not be a join key.
    busy = bounded_broadcast(_written(busy))
    for end in ("a", "b"):
        links = links.join(busy.withColumnRenamed("card_id", end), end, "left_anti")
    groups = connected_groups(links.select("a", "b"))
    sizes = groups.groupBy("household").agg(F.count(F.lit(1)).alias("cards"))
    return groups.join(sizes, "household").select("card_id", "household", "cards")


def connected_groups(links: DataFrame) -> DataFrame:
    """card_id and household (the smallest card id reachable) for every end of links (a, b).

    Every card points to the smallest card known in its group, at first its smallest
    neighbour. In each step, a link's ends are replaced by the cards they point to, and
    links within a group vanish, so that groups merge until no link is left.
    """
    found = None
    links = _written(links.filter("a <> b"))
    while not links.isEmpty():
        both = links.select("a", "b").unionAll(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b"))
        # A pointer to a larger card would make a circle: the smallest of all around stays its own root.
        points = _roots(least.select(F.col("a").alias("card_id"), F.least("a", "b").alias("household")))
        found = points if found is None else _written(_follow(found, points))
        a, b = (points.select(F.col("card_id").alias(end), F.col("household").alias(f"{end}_root")) for end in ("a", "b"))
        links = _written(links.join(a, "a").join(b, "b").filter("a_root <> b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct())
    return links.select(F.col("a").alias("card_id"), F.col("b").alias("household")) if found is None else found


def _follow(points: DataFrame, further: DataFrame) -> DataFrame:
    """points, with each household replaced by the one that it points to in further."""
    onward = further.select(F.col("card_id").alias("household"), F.col("household").alias("onward"))
    return points.join(onward, "household", "left").select("card_id", F.coalesce("onward", "household").alias("household"))


def _roots(points: DataFrame) -> DataFrame:
    """Follow pointers to smaller cards until each card points to one that points to itself."""
    points = _written(points)
    while True:
        further = _written(_follow(points, points))
        if further.join(points, ["card_id", "household"], "left_anti").isEmpty():
            return points
        points = further


def _written(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


# The same result stated in SQL for DuckDB over the raw tables.
CARD_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT shop_id, closing, card_id FROM ({EVENTS_SQL}) x WHERE card_id IS NOT NULL),
l AS (SELECT DISTINCT p.card_id AS a, q.card_id AS b FROM e p JOIN e q ON p.shop_id = q.shop_id AND p.closing = q.closing AND p.card_id <> q.card_id),
few AS (SELECT a FROM l GROUP BY a HAVING COUNT(*) <= 10),
k AS (SELECT a, b FROM l WHERE a IN (SELECT a FROM few) AND b IN (SELECT a FROM few)),
r AS (SELECT a, a AS reached FROM k UNION SELECT r.a, k.b FROM r JOIN k ON k.a = r.reached)
SELECT a AS card_id, MIN(reached) AS household, COUNT(*) AS cards FROM r GROUP BY a
"""
