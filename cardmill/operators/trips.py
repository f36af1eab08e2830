"""Shopping trips: purchases of a card that are close in time, over all shops.

Purchases are first summed by card, shop and hour. Such parts can be made of any portion
of the purchases, in any order, and added up later, as purchases within an hour always
belong to one trip. Only the hours of a card are then put in order to find where trips
begin, so a card used all day in every shop costs no more than its hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.operators.card_use import EVENTS_SQL
from cardmill.schemas import BALANCE

MOST_APART = timedelta(hours=2)


def trip_parts(events: DataFrame) -> DataFrame:
    """Purchases summed by card, shop and hour: card_id, shop_id, started_at, ended_at, purchases, amount."""
    purchases = events.filter(F.col("card_id").isNotNull()).groupBy("card_id", "shop_id", "closing", "at").agg(F.sum("value").alias("value"))
    return purchases.groupBy("card_id", "shop_id", F.date_trunc("HOUR", "at").alias("hour")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("purchases"),
        F.sum("value").cast(BALANCE).alias("amount")).drop("hour")


def merged_trips(parts: DataFrame, apart: timedelta = MOST_APART) -> DataFrame:
    """Trips of one row each: a card's next purchase belongs to the same trip if it is at most apart later.

    apart is an hour at least.
    """
    if apart < timedelta(hours=1):
        raise ValueError("purchases within an hour are one trip")
    parts = parts.withColumn("hour", F.date_trunc("HOUR", "started_at"))
    hours = parts.groupBy("card_id", "hour").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    in_order = Window.partitionBy("card_id").orderBy("hour")
    before = F.lag("last").over(in_order)
    begins = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {int(apart.total_seconds())} SECONDS"))
    trips = hours.withColumn("begun", F.when(begins, F.col("first"))).select(
        "card_id", "hour", F.last("begun", ignorenulls=True).over(in_order).alias("trip"))
    per_shop = parts.join(trips, ["card_id", "hour"]).groupBy("card_id", "trip", "shop_id").agg(
        F.max("ended_at").alias("ended_at"), F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount"))
    return per_shop.groupBy("card_id", F.col("trip").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("shops"),
        F.sum("amount").cast(BALANCE).alias("amount"))


# The same result stated in SQL for DuckDB over the raw tables.
SHOPPING_TRIPS_SQL = f"""
WITH e AS (SELECT card_id, shop_id, closing, used_at, value FROM ({EVENTS_SQL}) x WHERE card_id IS NOT NULL),
b AS (SELECT *, CASE WHEN used_at <= LAG(used_at) OVER (PARTITION BY card_id ORDER BY used_at) + INTERVAL 2 HOUR THEN 0 ELSE 1 END AS begins FROM e),
t AS (SELECT *, SUM(begins) OVER (PARTITION BY card_id ORDER BY used_at) AS trip FROM b)
SELECT card_id, MIN(used_at) AS started_at, MAX(used_at) AS ended_at, COUNT(DISTINCT (shop_id, closing)) AS purchases,
       COUNT(DISTINCT shop_id) AS shops, CAST(SUM(value) AS DECIMAL(38, 5)) AS amount
FROM t GROUP BY card_id, trip
"""
