"""When shops were down, from the log of their sync outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill import rules

FAILURES = (*rules.FAILURE_OUTCOMES, "unreachable")
SUCCESSES = ("full_written", "delta_written", "no_rows", "compacted")


def shop_downtime(outcomes: DataFrame) -> DataFrame:
    """Periods from a shop's first failure until its next success at a later time, with the failures in them.

    A success logged at the same time as a failure is ignored, repeated rows count once,
    and up_at is null while a shop is still down.
    """
    failed = F.col("event").isin(*FAILURES)
    instants = outcomes.filter(failed | F.col("event").isin(*SUCCESSES)).groupBy("shop_id", "at").agg(
        F.size(F.collect_set(F.when(failed, F.col("event")))).alias("failures"))
    later = Window.partitionBy("shop_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    up_at = F.min(F.when(F.col("failures") == 0, F.col("at"))).over(later)
    # Failures with the same next success make up one period.
    return (instants.withColumn("up_at", up_at).filter("failures > 0").groupBy("shop_id", "up_at")
            .agg(F.min("at").alias("down_from"), F.sum("failures").alias("failures"))
            .select("shop_id", "down_from", "up_at", "failures"))


# The same result stated in SQL for DuckDB over the raw table.
SHOP_DOWNTIME_SQL = """
WITH f AS (SELECT DISTINCT shop_id, event, "at" FROM sync_outcomes WHERE event IN ('step_failed', 'full_query_failed', 'unreachable')),
s AS (SELECT DISTINCT shop_id, "at" FROM sync_outcomes o WHERE event IN ('full_written', 'delta_written', 'no_rows', 'compacted')
      AND NOT EXISTS (SELECT 1 FROM f WHERE f.shop_id = o.shop_id AND f."at" = o."at")),
p AS (SELECT f.shop_id, f.event, f."at", MIN(s."at") AS up_at FROM f LEFT JOIN s ON s.shop_id = f.shop_id AND s."at" > f."at" GROUP BY ALL)
SELECT shop_id, MIN("at") AS down_from, up_at, COUNT(*) AS failures FROM p GROUP BY shop_id, up_at
"""
