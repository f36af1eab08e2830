"""Ledger compaction and the tier award as jobs that write new versions of their tables.

A compaction writes the compacted ledger, a folder per shop, to a new location, never
over the one it reads, and only then the registry. A run stopped between the two writes
and run again on the written ledger with the unchanged registry reaches the same ledger:
compacted entries are stamped after the high-water mark, so a second pass finds nothing
left to sum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators.compaction import compact_entries, compaction_targets, mark_compacted
from cardmill.operators.discounts import cards_in_line
from cardmill.operators.tiers import merge_tiers, merged_card_id, tier_award as award
from cardmill.session import new_run_dir
from cardmill.sources.registry import read_shops
from cardmill.sources.store import TableVersions, write_by_shop
from cardmill.sources.tables import read_path, table_path

AS_OF = rules.DEFAULT_AS_OF


class RunHalted(RuntimeError):
    """Raised by a run told to stop after one of its writes, as a lost driver would."""

    def __init__(self, step: str, written: dict[str, str]):
        super().__init__(f"run stopped after writing the {step}")
        self.step = step
        self.written = written


def run_compaction(spark: SparkSession, ledger_path: str, shops_path: str, out_dir: str, as_of: datetime,
                   offset_seconds: int = 2, halt_after: str | None = None) -> dict[str, str]:
    """Compact the ledger of the due shops; write it, then the registry. Returns the locations written.

    `halt_after='ledger'` stops between the two writes.
    """
    shops = read_shops(spark, shops_path)
    targets = compaction_targets(shops, as_of, offset_seconds)
    written = {"ledger": f"{out_dir}/ledger"}
    write_by_shop(compact_entries(read_path(spark, ledger_path, "ledger"), targets), written["ledger"])
    if halt_after == "ledger":
        raise RunHalted("ledger", written)
    written["shops"] = f"{out_dir}/shops"
    mark_compacted(shops, targets).coalesce(1).write.mode("errorifexists").parquet(written["shops"])
    return written


def _compacted(spark: SparkSession, tables_dir: str, as_of: datetime) -> dict[str, str]:
    return run_compaction(spark, table_path(tables_dir, "ledger"), table_path(tables_dir, "shops"), new_run_dir(spark, "compaction"), as_of)


def compact_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The ledger after compacting every due shop, read back from its new location."""
    return read_path(spark, _compacted(spark, tables_dir, as_of)["ledger"], "ledger")


def compact_ledger_shops(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The registry after compaction, read back from its new location."""
    return read_shops(spark, _compacted(spark, tables_dir, as_of)["shops"])


def compact_ledger_restart(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compaction stopped between its ledger and registry writes, then run again on what
    was written and the unchanged registry; returns the final ledger."""
    run = new_run_dir(spark, "compaction-restart")
    shops_path = table_path(tables_dir, "shops")
    try:
        run_compaction(spark, table_path(tables_dir, "ledger"), shops_path, f"{run}/v1", as_of, halt_after="ledger")
        raise AssertionError("the first run was expected to stop after its ledger write")
    except RunHalted as halted:
        left = halted.written["ledger"]
    return read_path(spark, run_compaction(spark, left, shops_path, f"{run}/v2", as_of)["ledger"], "ledger")


def tier_award(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Award the tier to every qualifying card; the new tiers table goes to a new location."""
    tiers = TableVersions(spark, f"{new_run_dir(spark, 'tier-award')}/tiers", "tiers")
    new = award(read_path(spark, table_path(tables_dir, "ledger"), "ledger"),
                read_path(spark, table_path(tables_dir, "tiers"), "tiers"), as_of)
    label = f"award-{as_of:%Y%m%dT%H%M%S}"
    tiers.commit(label, tiers.write(new, label))
    return tiers.read()


def run_card_merge(ledger: DataFrame, tiers: DataFrame, new_ledger: TableVersions, new_tiers: TableVersions, as_of: datetime) -> None:
    """Rewrite ledger and tiers under one number per card, then award the tier on the merged balances.

    Both go to new versions; merged tables stay as they are when merged again, so a run
    stopped between the two commits can be repeated.
    """
    label = f"merge-{as_of:%Y%m%dT%H%M%S}"
    new_ledger.commit(label, new_ledger.write(ledger.withColumn("card_id", merged_card_id(F.col("card_id"))), label))
    new_tiers.commit(label, new_tiers.write(award(new_ledger.read(), merge_tiers(tiers), as_of), label))


def merge_card_spellings(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Merge cards split by case or outer blanks; returns the new tiers."""
    run = new_run_dir(spark, "card-merge")
    ledger, tiers = TableVersions(spark, f"{run}/ledger", "ledger", by_shop=True), TableVersions(spark, f"{run}/tiers", "tiers")
    run_card_merge(read_path(spark, table_path(tables_dir, "ledger"), "ledger"),
                   read_path(spark, table_path(tables_dir, "tiers"), "tiers"), ledger, tiers, as_of)
    return tiers.read()


def run_tier_roll_out(ledger: DataFrame, tiers: DataFrame, cards: DataFrame, new_tiers: TableVersions, new_cards: TableVersions,
                      as_of: datetime) -> DataFrame:
    """Award the tier, then write all card records with their card's central percent; returns the records that change.

    Both tables go to new versions, tiers first. A second run on them changes nothing.
    """
    label = f"roll-out-{as_of:%Y%m%dT%H%M%S}"
    new_tiers.commit(label, new_tiers.write(award(ledger, tiers, as_of), label))
    in_line = cards_in_line(cards, new_tiers.read())
    new_cards.commit(label, new_cards.write(in_line, label))
    return in_line.filter("old_percent <> percent").withColumnRenamed("percent", "new_percent")


def roll_out_tiers(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Card records in the shops' checkout systems that did not grant the central discount yet."""
    run = new_run_dir(spark, "tier-roll-out")
    return run_tier_roll_out(*(read_path(spark, table_path(tables_dir, name), name) for name in ("ledger", "tiers", "cards")),
                             TableVersions(spark, f"{run}/tiers", "tiers"), TableVersions(spark, f"{run}/cards", "cards"), as_of
                             ).select("shop_id", "card_ref", "card_id", "old_percent", "new_percent")
