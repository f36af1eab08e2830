"""Tiers from a stream of ledger entries: a running balance per card in state, awards on crossing.

The running balance is a streaming aggregation in update mode, kept in the
RocksDB state store under the checkpoint, so it survives restarts; partial
aggregation inside each micro-batch keeps a hot card from flooding one task.
Each micro-batch appends the cards that earned the tier in it under its batch id (once
across replays). Awards are never revoked, so each card is written once at most, and
what the stream keeps grows with the cards that earn the tier, not with its running time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmill import rules
from cardmill.operators.tiers import upsert_tiers
from cardmill.schemas import BALANCE, LEDGER
from cardmill.sources.store import KeyedAppends
from cardmill.streaming.accruals import STATE_STORE, StreamHalted, await_streams


def start_tier_stream(spark: SparkSession, ledger_dir: str, awards: KeyedAppends, checkpoint_dir: str,
                      threshold: int = rules.TIER_THRESHOLD, percent: int = rules.TIER_PERCENT,
                      max_files_per_trigger: int | None = None, halt_after_batch: int | None = None
                      ) -> StreamingQuery:
    """Start the running-balance stream over ledger entries arriving in `ledger_dir`.

    `awards` receives a tier row per card that earns it, stamped with the card's latest entry time seen so far.
    """
    reader = spark.readStream.schema(LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    balances = (reader.parquet(ledger_dir).filter(F.col("card_id").isNotNull())
                .groupBy("card_id")
                .agg(F.sum("amount").cast(BALANCE).alias("balance"), F.max("batch_ts").alias("last_entry")))

    def award(batch: DataFrame, batch_id: int) -> None:
        crossed = batch.filter(F.col("balance") > F.lit(threshold).cast(BALANCE)).select(
            "card_id", F.lit(percent).cast("int").alias("percent"), F.col("last_entry").alias("updated_at")).cache()
        try:
            # The count runs the whole batch, so that its balances are kept even if nobody crossed.
            if crossed.count() and awards.log.find(f"awards-{batch_id}") is None:
                new = crossed.join(awards.read().select("card_id"), "card_id", "left_anti")
                awards.append(new, f"awards-{batch_id}")
        finally:
            crossed.unpersist()
        if halt_after_batch is not None and batch_id >= halt_after_batch:
            raise StreamHalted(f"tier stream stopped after batch {batch_id}")

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return (balances.writeStream.outputMode("update").foreachBatch(award)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_tiers(base_tiers: DataFrame, awards: KeyedAppends) -> DataFrame:
    """The starting tiers with all awards so far."""
    return upsert_tiers(base_tiers, awards.read())


def run_tier_stream(spark: SparkSession, ledger_dir: str, base_tiers: DataFrame, root: str,
                    max_files_per_trigger: int | None = None, halt_after_batch: int | None = None) -> DataFrame:
    """Run the tier stream to the end of its input (restarting once if told to halt) and
    return the resulting tiers."""
    awards = KeyedAppends(spark, f"{root}/tiers", "tiers", by_shop=False)
    checkpoint = f"{root}/checkpoints/tiers"
    if halt_after_batch is not None:
        await_streams([start_tier_stream(spark, ledger_dir, awards, checkpoint, max_files_per_trigger=max_files_per_trigger,
                                         halt_after_batch=halt_after_batch)])
    if not await_streams([start_tier_stream(spark, ledger_dir, awards, checkpoint, max_files_per_trigger=max_files_per_trigger)]):
        raise RuntimeError("the tier stream failed")
    return current_tiers(base_tiers, awards)
