"""Reading the central ledger, for all shops or a chosen few."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.sources.tables import read_path


def read_ledger(spark: SparkSession, path: str, shop_ids: Iterable[int] | None = None) -> DataFrame:
    """The ledger stored at `path`, optionally only the given shops' entries.

    The shop list is a literal filter, so it reaches the Parquet scan: files and
    row groups of other shops are skipped on shop-clustered ledgers.
    """
    ledger = read_path(spark, path, "ledger")
    if shop_ids is None:
        return ledger
    return ledger.filter(F.col("shop_id").isin(sorted(set(shop_ids))))
