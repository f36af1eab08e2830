"""Receipts assembled from streams: any order of arrival, restarts, and parts that never come."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import functions as F

from cardmill.operators.receipts import eligible_receipts, join_receipts, signed_amounts
from cardmill.session import new_run_dir
from cardmill.sources.tables import read_receipt_tables, read_table
from cardmill.streaming.assembly import PARTS, WAIT, ReceiptStreams, read_assembled, start_assembly
from tests.compare import rows_of


def assemble(spark, run: str, wait: timedelta = WAIT) -> None:
    start_assembly(spark, ReceiptStreams(*(f"{run}/{table}" for table in PARTS)), f"{run}/out", f"{run}/checkpoint", wait=wait).awaitTermination()


def test_any_order_and_a_restart_give_the_batch_result(spark, odd):
    """Every table arrives in two halves of its own, the second after the stream was stopped."""
    run = new_run_dir(spark, "assembly-test")
    for half in (0, 1):
        for seed, table in enumerate(PARTS):
            late = F.pmod(F.hash("receipt_id", F.lit(seed)), F.lit(2)) == half
            read_table(spark, odd, table).filter(late).write.mode("append").parquet(f"{run}/{table}")
        assemble(spark, run)
    want = signed_amounts(eligible_receipts(join_receipts(read_receipt_tables(spark, odd))))
    assert sorted(rows_of(read_assembled(spark, f"{run}/out")), key=repr) == sorted(rows_of(want), key=repr)


def test_incomplete_receipts_are_let_go(spark):
    """A header whose other parts come after the waiting time gives no row; one that is complete in time does."""
    run, wait = new_run_dir(spark, "assembly-wait-test"), timedelta(seconds=1)
    parts = dict(zip(PARTS, ("0 AS receipt_type", "CAST(5 AS DECIMAL(18,2)) AS amount", "0 AS result, TIMESTAMP_NTZ'1999-01-01 00:00:00' AS closed_at",
                             "'card' AS card_id, 0 AS deleted"), strict=True))

    def arrive(receipt: int, *tables: str) -> None:
        for table in tables:
            row = spark.sql(f"SELECT 1 AS shop_id, 1 AS till_id, CAST({receipt} AS BIGINT) AS receipt_id, {parts[table]}")
            row.write.mode("append").parquet(f"{run}/{table}")

    arrive(1, "receipt_headers")
    arrive(2, *PARTS)
    assemble(spark, run, wait)
    time.sleep(2)
    arrive(1, *PARTS[1:])
    assemble(spark, run, wait)
    assert [r["receipt_id"] for r in read_assembled(spark, f"{run}/out").collect()] == [2]
