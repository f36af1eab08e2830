"""Accruals: receipt closings and cheques, read as streams, become ledger entries.

Only the closing tables (receipt footers, cheques) are streamed; the other tables
of each layout are joined to each micro-batch, cut first to what lies near the
batch's ids or stored by their join keys, which assumes they land before their closings. Each micro-batch runs the batch totals operator on
its closings and appends the result to a keyed store under the batch id, so a
micro-batch replayed after a restart finds its key committed and adds nothing.
Totals are not truncated, so they do not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmill.operators.cheques import cheque_totals_full
from cardmill.operators.ledger import shop_card_balances
from cardmill.operators.receipts import receipt_totals_full
from cardmill.operators.registry import bounded_broadcast
from cardmill.schemas import CHEQUES, LEDGER_AMOUNT, RECEIPT_FOOTERS
from cardmill.sources.store import KeyedAppends
from cardmill.sources.tables import ChequeTables, ReceiptTables

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Ids per block, by which tables are cut to a micro-batch: a few ten thousand blocks for a hundred million rows.
ID_BLOCK = 4096


class StreamHalted(RuntimeError):
    """Raised inside a micro-batch told to stop the stream after it, as a lost driver would."""


@dataclass
class AccrualSources:
    """Where closings arrive, and the rest of each layout read whole.

    `by_key`: that rest lies in buckets of its join keys. Micro-batches then join it in place,
    hashing their few closings, and need no cut of it.
    """

    footers_dir: str
    cheques_dir: str
    receipts: ReceiptTables
    cheques: ChequeTables
    by_key: bool = False

    def receipts_for(self, footers: DataFrame) -> ReceiptTables:
        return self.receipts._replace(footers=footers.hint("shuffle_hash")) if self.by_key else receipts_for_batch(self.receipts, footers)

    def cheques_for(self, cheques: DataFrame) -> ChequeTables:
        return self.cheques._replace(cheques=cheques.hint("shuffle_hash")) if self.by_key else cheques_for_batch(self.cheques, cheques)


def _blocks(rows: DataFrame, key: str) -> DataFrame:
    """The blocks of ids that rows touch in each shop, computed once."""
    return rows.select("shop_id", F.floor(F.col(key) / ID_BLOCK).alias("_block")).distinct().localCheckpoint()


def _near(blocks: DataFrame, key: str, *tables: DataFrame) -> list[DataFrame]:
    """The rows of each table in the given blocks of ids.

    A shop's ids mostly grow with time, so a micro-batch touches few blocks. One range of ids would
    not do: shops differ in size, and a till whose clock is off stretches it over the whole history.
    Shops and range are still literal filters, which reach the scans: shop folders and id-sorted
    row groups outside them are skipped.
    """
    row = blocks.agg(F.collect_set("shop_id").alias("shops"), F.min("_block").alias("lo"), F.max("_block").alias("hi")).first()
    if row["lo"] is None:
        return [table.filter(F.lit(False)) for table in tables]
    inside = F.col("shop_id").isin(row["shops"]) & F.col(key).between(row["lo"] * ID_BLOCK, (row["hi"] + 1) * ID_BLOCK)
    chosen = bounded_broadcast(blocks)
    return [table.filter(inside).withColumn("_block", F.floor(F.col(key) / ID_BLOCK))
            .join(chosen, ["shop_id", "_block"], "left_semi").select(*table.columns) for table in tables]


def receipts_for_batch(tables: ReceiptTables, footers: DataFrame) -> ReceiptTables:
    """The receipt tables cut to the blocks of receipt ids that a micro-batch's closings touch.

    The cut is a superset of the rows the batch's closings join, so totals are
    unchanged, while the rest of the history stays out of the joins.
    """
    headers, subtotals, discounts = _near(_blocks(footers, "receipt_id"), "receipt_id", tables.headers, tables.subtotals, tables.discounts)
    return ReceiptTables(headers, subtotals, footers, discounts)


def cheques_for_batch(tables: ChequeTables, cheques: DataFrame) -> ChequeTables:
    """The cheque tables cut to the blocks that a micro-batch's cheques and their lines touch (see receipts_for_batch)."""
    [lines] = _near(_blocks(cheques, "cheque_id"), "cheque_id", tables.lines)
    [discounts] = _near(_blocks(lines, "line_id"), "line_id", tables.line_discounts)
    return ChequeTables(cheques, lines, discounts, tables.cards)


def _stamp(totals: DataFrame) -> DataFrame:
    return totals.select("card_id", "amount", "shop_id", F.localtimestamp().alias("batch_ts"))


class Summaries(NamedTuple):
    """What a micro-batch of closings adds to the store, per layout."""

    of_receipts: Callable[[ReceiptTables], DataFrame]
    of_cheques: Callable[[ChequeTables], DataFrame]


LEDGER_ENTRIES = Summaries(lambda tables: _stamp(receipt_totals_full(tables)), lambda tables: _stamp(cheque_totals_full(tables, chosen=tables.cheques)))


def start_accruals(spark: SparkSession, sources: AccrualSources, store: KeyedAppends, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, halt_after_batch: int | None = None,
                   summaries: Summaries = LEDGER_ENTRIES) -> list[StreamingQuery]:
    """Start the two accrual streams (receipts, cheques), processing what is available now.

    Each micro-batch's closings are summed up and appended to the store; ledger entries
    are stamped with the time their micro-batch ran.
    `halt_after_batch` stops each stream right after appending that batch.
    """
    def read(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    def receipts_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(summaries.of_receipts(sources.receipts_for(batch)), f"receipts-{batch_id}")
        if halt_after_batch is not None and batch_id >= halt_after_batch:
            raise StreamHalted(f"receipt accruals stopped after batch {batch_id}")

    def cheques_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(summaries.of_cheques(sources.cheques_for(batch)), f"cheques-{batch_id}")
        if halt_after_batch is not None and batch_id >= halt_after_batch:
            raise StreamHalted(f"cheque accruals stopped after batch {batch_id}")

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    queries = []
    for name, path, schema, handler in (
        ("receipts", sources.footers_dir, RECEIPT_FOOTERS, receipts_batch),
        ("cheques", sources.cheques_dir, CHEQUES, cheques_batch),
    ):
        queries.append(read(path, schema).writeStream.foreachBatch(handler)
                       .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                       .trigger(availableNow=True).start())
    return queries


def await_streams(queries: list[StreamingQuery]) -> bool:
    """Wait for the streams to finish; returns False if any of them was told to stop.

    Any other error is raised with its cause.
    """
    ok = True
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as err:
            if StreamHalted.__name__ not in str(err):
                raise
            ok = False
    return ok


def accrual_totals(store: KeyedAppends) -> DataFrame:
    """Accrued entries summed per shop and card, as one table."""
    return shop_card_balances(store.read()).select(
        "shop_id", "card_id", F.col("balance").cast(LEDGER_AMOUNT).alias("amount"))


def run_accruals(spark: SparkSession, sources: AccrualSources, root: str, max_files_per_trigger: int | None = None,
                 halt_after_batch: int | None = None, summaries: Summaries = LEDGER_ENTRIES, table: str = "ledger") -> KeyedAppends:
    """Run both accrual streams to the end of their input; what they add lands below `root`."""
    store = KeyedAppends(spark, f"{root}/{table}", table, by_shop=True)
    ok = await_streams(start_accruals(spark, sources, store, f"{root}/checkpoints", max_files_per_trigger,
                                      halt_after_batch, summaries))
    if not ok and halt_after_batch is None:
        raise RuntimeError("an accrual stream failed")
    return store
