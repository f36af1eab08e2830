"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import cardmill
from cardmill.session import scratch_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # Python workers on this machine look for the package where this process found it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(cardmill.__file__).parents[1]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written to the shared checkpoint folder.

    Unlike a cache, the copy survives the loss of the executors that made it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
