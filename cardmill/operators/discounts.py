"""Discounts over time: the percent each card had when it was used, and card records in line with the tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators.as_of import as_of_join
from cardmill.operators.card_use import EVENTS_SQL
from cardmill.operators.ledger import THRESHOLD_CROSSING_DATES_SQL, threshold_crossing_dates
from cardmill.operators.tiers import TIER_AWARD_SQL


def discount_changes(ledger: DataFrame, tiers: DataFrame, threshold: int = rules.TIER_THRESHOLD,
                     percent: int = rules.TIER_PERCENT) -> DataFrame:
    """When each card's discount was set: by its tier row, and by the award at the first batch above the threshold.

    card_id, at, percent, rank; at equal times the award, which has the higher rank, holds.
    """
    set_by_tier = tiers.select("card_id", F.col("updated_at").alias("at"), "percent", F.lit(0).alias("rank"))
    awarded = threshold_crossing_dates(ledger, threshold).select(
        "card_id", F.col("crossed_at").alias("at"), F.lit(percent).cast("int").alias("percent"), F.lit(1).alias("rank"))
    return set_by_tier.unionByName(awarded)


def discount_in_force(events: DataFrame, changes: DataFrame) -> DataFrame:
    """The percent each card had at each of its purchases, 0 before its first change.

    One row per card and receipt or cheque, however many rows of it name the card.
    """
    used = events.filter(F.col("card_id").isNotNull()).select("shop_id", "closing", "card_id", "at").distinct()
    till = F.when(F.col("closing.layout") == "receipt", F.col("closing.till_id"))
    return as_of_join(used, changes, "card_id", "at", "percent").select(
        "shop_id", till.alias("till_id"), F.col("closing.id").alias("purchase_id"), "card_id", "at",
        F.coalesce("percent", F.lit(0)).alias("percent"))


def cards_in_line(cards: DataFrame, tiers: DataFrame) -> DataFrame:
    """The card records with the percent of their card's tier, even a lower one; records without a tier stay."""
    central = tiers.select("card_id", F.col("percent").alias("central"))
    return cards.join(central, "card_id", "left").select(
        "shop_id", "card_ref", "card_id", F.col("percent").alias("old_percent"), F.coalesce("central", "percent").alias("percent"))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
DISCOUNT_IN_FORCE_SQL = f"""
WITH u AS (SELECT DISTINCT shop_id, CASE WHEN layout = 'r' THEN till_id END AS till_id, id AS purchase_id, card_id, used_at, layout
           FROM ({EVENTS_SQL}) e WHERE card_id IS NOT NULL),
a AS ({THRESHOLD_CROSSING_DATES_SQL})
SELECT u.shop_id, u.till_id, u.purchase_id, u.card_id, u.used_at AS at,
       CASE WHEN a.crossed_at <= u.used_at AND (t.updated_at IS NULL OR t.updated_at > u.used_at OR a.crossed_at >= t.updated_at) THEN 5
            WHEN t.updated_at <= u.used_at THEN t.percent ELSE 0 END AS percent
FROM u LEFT JOIN tiers t ON t.card_id = u.card_id LEFT JOIN a ON a.card_id = u.card_id
"""

ROLL_OUT_TIERS_SQL = f"""
SELECT c.shop_id, c.card_ref, c.card_id, c.percent AS old_percent, t.percent AS new_percent
FROM cards c JOIN ({TIER_AWARD_SQL}) t ON t.card_id = c.card_id WHERE c.percent <> t.percent
"""
