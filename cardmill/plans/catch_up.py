"""Bringing late arrivals into the ledger.

A closing that reaches its shop's database behind the high-water mark is never
extracted. A catch-up writes the missed events next to the ledger entries made of
them and commits both at once, so a retry adds nothing twice, and a later catch-up
knows what earlier ones brought in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardmill import rules
from cardmill.operators.card_use import late_entries
from cardmill.plans.extracts import batch_key
from cardmill.plans.reports import late_events
from cardmill.session import new_run_dir
from cardmill.sources.store import KeyedAppends, write_clustered
from cardmill.sources.tables import table_path

AS_OF = rules.DEFAULT_AS_OF
LABEL = "catch-up"
ENTRIES, EVENTS = "entries", "events"


def run_catch_up(spark: SparkSession, late: DataFrame, ledger: KeyedAppends, as_of: datetime) -> DataFrame:
    """Append what earlier catch-ups have not brought in of `late`; returns the entries of this one."""
    key = batch_key(LABEL, as_of)
    if ledger.log.find(key) is None:
        earlier = [path.removesuffix(ENTRIES) + EVENTS for done, path in ledger.committed().items() if done.startswith(LABEL)]
        if earlier:
            late = late.join(spark.read.parquet(*earlier).select("shop_id", "closing").distinct(), ["shop_id", "closing"], "left_anti")
        folder = ledger.log.new_path(key)
        late.write.mode("errorifexists").parquet(f"{folder}/{EVENTS}")
        write_clustered(late_entries(spark.read.parquet(f"{folder}/{EVENTS}"), as_of), f"{folder}/{ENTRIES}", ("card_id",))
        ledger.log.commit(key, f"{folder}/{ENTRIES}", version=0)
    return ledger.batch(key)


def late_arrival_catch_up(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The ledger entries of one catch-up over all late arrivals."""
    ledger = KeyedAppends(spark, f"{new_run_dir(spark, LABEL)}/ledger", base=table_path(tables_dir, "ledger"))
    return run_catch_up(spark, late_events(spark, tables_dir), ledger, as_of)
