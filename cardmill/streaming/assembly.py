"""Receipt assembly: counted receipts from four streams whose parts arrive in any order.

Headers, subtotals, footers and discount rows are joined as streams. What has arrived
waits in state until its other parts come. Only arrival times decide how long: a
receipt's own time may be years off without making it late. The filters of counted
receipts run before the joins, so that cancelled receipts and removed discounts never
wait. Results go to a folder that records each micro-batch's files once, so a restart
from the checkpoint writes no row twice.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardmill import rules
from cardmill.functions import signed_receipt_value
from cardmill.operators.receipts import RECEIPT_KEY, SIGNED_COLUMNS
from cardmill.schemas import PRICE, TABLES
from cardmill.streaming.accruals import STATE_STORE

WAIT = timedelta(days=30)
PARTS = "receipt_headers", "receipt_subtotals", "receipt_footers", "receipt_discounts"


class ReceiptStreams(NamedTuple):
    """The folders that the parts of receipts arrive in."""

    headers_dir: str
    subtotals_dir: str
    footers_dir: str
    discounts_dir: str


def _arriving(spark: SparkSession, path: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def assembled_receipts(headers: DataFrame, subtotals: DataFrame, footers: DataFrame, discounts: DataFrame,
                       wait: timedelta = WAIT) -> DataFrame:
    """Each kept discount row of a counted receipt with its signed amount, once all parts have arrived.

    Parts match if they arrive within that span before or after the receipt's header; the
    rest is let go some time later. A joined row keeps its header's arrival time, so the
    watermark stays behind twice the span, or joined rows would count as late themselves.
    """
    seconds = int(wait.total_seconds())

    def part(df: DataFrame, arrived: str) -> DataFrame:
        keys = [F.col(key).alias(f"{arrived}_{key}") for key in RECEIPT_KEY] if arrived != "arrived" else RECEIPT_KEY
        rest = [name for name in df.columns if name not in RECEIPT_KEY]
        return df.select(*keys, *rest, F.current_timestamp().alias(arrived)).withWatermark(arrived, f"{2 * seconds} seconds")

    receipts = part(headers.filter(F.col("receipt_type").isin(*rules.COUNTED_RECEIPT_TYPES)), "arrived")
    span = F.expr(f"INTERVAL {seconds} SECONDS")
    for name, df in (("subtotal", subtotals.select(*RECEIPT_KEY, "amount")),
                     ("footer", footers.filter("result = 0").select(*RECEIPT_KEY, "closed_at")),
                     ("discount", discounts.filter("deleted = 0 AND card_id IS NOT NULL").select(*RECEIPT_KEY, "card_id"))):
        other = part(df, name)
        same = [F.col(key) == F.col(f"{name}_{key}") for key in RECEIPT_KEY]
        in_time = F.col(name).between(F.col("arrived") - span, F.col("arrived") + span)
        receipts = receipts.join(other, [*same, in_time]).drop(name, *(f"{name}_{key}" for key in RECEIPT_KEY))
    signed = signed_receipt_value(F.col("receipt_type"), F.col("amount"))
    return receipts.withColumn("signed_amount", signed).select(*SIGNED_COLUMNS)


def start_assembly(spark: SparkSession, streams: ReceiptStreams, out: str, checkpoint_dir: str,
                   files_per_batch: int | None = None, wait: timedelta = WAIT) -> StreamingQuery:
    """Assemble what is available now; rows land in out, progress and waiting parts in checkpoint_dir."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")  # one store for each part of a join instead of four
    parts = (_arriving(spark, path, table, files_per_batch) for path, table in zip(streams, PARTS, strict=True))
    return (assembled_receipts(*parts, wait=wait).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_assembled(spark: SparkSession, out: str) -> DataFrame:
    """The receipts assembled so far; none if no receipt was complete yet."""
    known = {field.name: field for table in PARTS for field in TABLES[table]} | {"signed_amount": T.StructField("signed_amount", PRICE)}
    return spark.read.schema(T.StructType([known[name] for name in SIGNED_COLUMNS])).parquet(out).select(*SIGNED_COLUMNS)
