"""Discount tiers: which cards qualify, what an award changes, and the upsert itself."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.functions import as_ntz
from cardmill.schemas import BALANCE, TIER_COLUMNS


def qualifying_balances(balances: DataFrame, as_of: datetime | Column, threshold: int = rules.TIER_THRESHOLD,
                        percent: int = rules.TIER_PERCENT) -> DataFrame:
    """Cards of a (card_id, balance) table strictly above the threshold, stamped with
    the award percent and time; a null card id never qualifies."""
    stamp = as_ntz(as_of) if isinstance(as_of, datetime) else as_of
    return (balances.filter(F.col("card_id").isNotNull() & (F.col("balance") > F.lit(threshold).cast(BALANCE)))
            .select("card_id", F.lit(percent).cast("int").alias("percent"), stamp.alias("updated_at")))


def qualifying_cards(ledger: DataFrame, as_of: datetime, threshold: int = rules.TIER_THRESHOLD,
                     percent: int = rules.TIER_PERCENT) -> DataFrame:
    """Cards whose lifetime balance over all shops is strictly above the threshold,
    stamped with the award percent and time."""
    balances = (ledger.filter(F.col("card_id").isNotNull())
                .groupBy("card_id").agg(F.sum("amount").cast(BALANCE).alias("balance")))
    return qualifying_balances(balances, as_of, threshold, percent)


def moved_balances(balances: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """A (card_id, balance) table moved by ledger entries added and removed.

    Adding the changes to the previous balances costs a pass over the cards, not
    over the whole ledger; compaction needs no change, as it keeps every balance.
    """
    changes = (balances.select("card_id", F.col("balance").alias("amount"))
               .unionByName(added.select("card_id", "amount"))
               .unionByName(removed.select("card_id", (-F.col("amount")).alias("amount"))))
    return changes.groupBy("card_id").agg(F.sum("amount").cast(BALANCE).alias("balance"))


def balance_periods(opening: DataFrame, added: DataFrame, batches: Sequence[datetime]) -> DataFrame:
    """Each balance a card has over some ascending batch times: card_id, balance and `until`, the last batch with it.

    `opening` holds the balances at the first batch, `added` the ledger entries of later ones.
    """
    moves = (added.groupBy("card_id", "batch_ts").agg(F.sum("amount").cast(BALANCE).alias("amount"))
             .unionByName(opening.select("card_id", as_ntz(batches[0]).alias("batch_ts"), F.col("balance").alias("amount"))))
    in_time = Window.partitionBy("card_id").orderBy("batch_ts")
    following = F.lead("batch_ts").over(in_time)
    until = F.coalesce(*[F.when(F.col("following") > as_ntz(batch), as_ntz(batch)) for batch in reversed(batches)], as_ntz(batches[-1]))
    return (moves.select("card_id", F.sum("amount").over(in_time).cast(BALANCE).alias("balance"), following.alias("following"))
            .select("card_id", "balance", until.alias("until")))


def upsert_tiers(tiers: DataFrame, awarded: DataFrame) -> DataFrame:
    """Awarded cards replace their tier row; every other row stays. Nothing is revoked.

    Both sides are keyed by card_id, so the anti-join and the union need one
    shuffle of each side and no sort of the whole table.
    """
    kept = tiers.join(awarded.select("card_id"), "card_id", "left_anti")
    return kept.select(*TIER_COLUMNS).unionByName(awarded.select(*TIER_COLUMNS))


def tier_award(ledger: DataFrame, tiers: DataFrame, as_of: datetime, threshold: int = rules.TIER_THRESHOLD,
               percent: int = rules.TIER_PERCENT) -> DataFrame:
    """The new tiers table after awarding every qualifying card."""
    return upsert_tiers(tiers, qualifying_cards(ledger, as_of, threshold, percent))


def tier_changes(ledger: DataFrame, tiers: DataFrame, as_of: datetime,
                 threshold: int = rules.TIER_THRESHOLD, percent: int = rules.TIER_PERCENT) -> DataFrame:
    """For each qualifying card: its old percent, the new one, and the kind of change."""
    awarded = qualifying_cards(ledger, as_of, threshold, percent)
    old = tiers.select("card_id", F.col("percent").alias("old_percent"))
    change = (F.when(F.col("old_percent").isNull(), "new")
              .when(F.col("old_percent") < F.col("new_percent"), "raised")
              .when(F.col("old_percent") > F.col("new_percent"), "lowered")
              .otherwise("refreshed"))
    return (awarded.select("card_id", F.col("percent").alias("new_percent"))
            .join(old, "card_id", "left")
            .select("card_id", "old_percent", "new_percent", change.alias("change")))


def merged_card_id(card_id: Column) -> Column:
    """The number that all spellings of a card share: outer blanks and no-break spaces removed, ASCII letters in upper case."""
    return F.translate(F.btrim(card_id, F.lit(" \u00a0")), ascii_lowercase, ascii_uppercase)


def merge_tiers(tiers: DataFrame) -> DataFrame:
    """One row per merged card: the latest, of equally late ones that with the highest percent."""
    latest = F.max(F.struct("updated_at", "percent"))
    return (tiers.groupBy(merged_card_id(F.col("card_id")).alias("card_id")).agg(latest.alias("latest"))
            .select("card_id", "latest.percent", "latest.updated_at"))


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
QUALIFYING_CARDS_SQL = """
SELECT card_id, 5 AS percent, TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id HAVING SUM(amount) > 9999999
"""

TIER_AWARD_SQL = f"""
SELECT t.card_id, t.percent, t.updated_at FROM tiers t
WHERE t.card_id NOT IN (SELECT card_id FROM ({QUALIFYING_CARDS_SQL}) q)
UNION ALL
SELECT card_id, percent, updated_at FROM ({QUALIFYING_CARDS_SQL}) q
"""

TIER_CHANGES_SQL = f"""
SELECT q.card_id, t.percent AS old_percent, 5 AS new_percent,
       CASE WHEN t.percent IS NULL THEN 'new' WHEN t.percent < 5 THEN 'raised'
            WHEN t.percent > 5 THEN 'lowered' ELSE 'refreshed' END AS change
FROM ({QUALIFYING_CARDS_SQL}) q LEFT JOIN tiers t ON t.card_id = q.card_id
"""

_MERGED_ID_SQL = f"translate(trim(card_id, ' ' || chr(160)), '{ascii_lowercase}', '{ascii_uppercase}')"

MERGE_CARD_SPELLINGS_SQL = f"""
WITH q AS (
  SELECT {_MERGED_ID_SQL} AS card_id FROM ledger WHERE card_id IS NOT NULL GROUP BY ALL HAVING SUM(amount) > 9999999
), t AS (
  SELECT {_MERGED_ID_SQL} AS card_id, percent, updated_at FROM tiers
)
SELECT card_id, percent, updated_at FROM t WHERE card_id NOT IN (SELECT card_id FROM q)
QUALIFY ROW_NUMBER() OVER (PARTITION BY card_id ORDER BY updated_at DESC, percent DESC) = 1
UNION ALL
SELECT card_id, 5, TIMESTAMP '2026-07-01 00:00:00' FROM q
"""
