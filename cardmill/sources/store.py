"""Crash-safe table storage on plain Parquet, without deleting anything.

No transactional table format is assumed, so every write goes to a fresh folder
and becomes visible only through a commit record appended afterwards to a small
log table next to it. A crash before the commit leaves an orphan folder that no
reader ever lists; a retry writes a new folder and commits that. Nothing is
overwritten in place and nothing written by another run is removed.

Two shapes are built on that log:

* `KeyedAppends` - a table that grows by keyed batches. A batch key is committed
  at most once, so retrying an append (after a lost driver or a replayed
  micro-batch) adds nothing twice.
* `TableVersions` - a table replaced as a whole; readers see the latest committed
  version, and a run that stops before its commit leaves the old version current.

The log holds one row per commit, so it stays tiny next to the data it points to.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.schemas import TABLES

COMMITS = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])


def _slug(key: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", key)[:80]


def write_clustered(df: DataFrame, path: str, order: tuple[str, ...] = ()) -> None:
    """Write a batch with each shop's rows side by side, sorted on (shop_id, *order).

    The rows are hashed by shop, so the input is computed once; adaptive execution splits
    a hot shop over several tasks and puts small ones together. Sorted rows let a shop
    filter skip row groups without a folder per shop in every small batch.
    """
    df.hint("rebalance", "shop_id").sortWithinPartitions("shop_id", *order).write.mode("errorifexists").parquet(path)


def write_by_shop(df: DataFrame, path: str) -> None:
    """Write a whole table with a folder per shop, so that Spark reads only the shops asked for.

    Rows are gathered as for a clustered batch, so a shop has few files.
    """
    df.hint("rebalance", "shop_id").write.mode("errorifexists").partitionBy("shop_id").parquet(path)


def stored_by_key(df: DataFrame, path: str, keys: tuple[str, ...]) -> DataFrame:
    """A copy of a table in buckets of its join key, for joins that are repeated.

    Such joins move only their other side. There are as many buckets as shuffle partitions, as
    Spark would otherwise shuffle both sides. The table's name lives in the session's catalog.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"cardmill_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.format("parquet").option("path", path)
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
    return df.sparkSession.table(name)


class CommitLog:
    """Append-only log of commits: (version, key, folder), one small file per commit.

    Versions count up from 1, so their order does not depend on any clock. Each key has a
    folder of its own in the log: looking one up does not read the others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def _read(self, keys: str) -> DataFrame | None:
        """The log of the keys that a pattern matches; None before their first commit."""
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.log_path}/{keys}/*")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def records(self) -> list[tuple[str, str]]:
        """(key, path) of every commit, oldest first; none before the first commit."""
        log = self._read("*")
        return [] if log is None else [(r["key"], r["path"]) for r in log.orderBy("version", "key", "path").collect()]

    def latest(self) -> tuple[int, str | None]:
        """Version and path of the newest commit; 0 and None before the first."""
        log = self._read("*")
        row = None if log is None else log.orderBy(F.desc("version"), F.desc("key"), F.desc("path")).first()
        return (row["version"], row["path"]) if row else (0, None)

    def find(self, key: str) -> str | None:
        """The folder committed first under a key."""
        log = self._read(_slug(key))
        row = None if log is None else log.filter(F.col("key") == key).orderBy("version", "path").first()
        return row["path"] if row else None

    def commit(self, key: str, path: str, version: int | None = None) -> None:
        """Record a commit as the newest version, or as the given one where order does not matter."""
        version = self.latest()[0] + 1 if version is None else version
        row = self.spark.createDataFrame([(version, key, path)], COMMITS)
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/{_slug(key)}/{uuid.uuid4().hex}")

    def new_path(self, key: str) -> str:
        return f"{self.root}/data/{_slug(key)}-{uuid.uuid4().hex[:12]}"


class KeyedAppends:
    """A table of one declared schema that grows by keyed, exactly-once batches.

    `base` may name an existing table that the batches extend; it is read, never
    copied or changed.
    """

    def __init__(self, spark: SparkSession, root: str, table: str = "ledger", base: str | None = None,
                 by_shop: bool = True):
        self.spark = spark
        self.table = table
        self.base = base
        self.by_shop = by_shop
        self.log = CommitLog(spark, root)

    def committed(self) -> dict[str, str]:
        """Committed batch keys and their folders; the first commit of a key wins."""
        out: dict[str, str] = {}
        for key, path in self.log.records():
            out.setdefault(key, path)
        return out

    def append(self, batch: DataFrame, key: str) -> bool:
        """Append `batch` under `key` unless that key is already committed.

        Returns whether this call wrote the batch.
        """
        if self.log.find(key):
            return False
        path = self.log.new_path(key)
        columns = TABLES[self.table].fieldNames()
        if self.by_shop:
            write_clustered(batch.select(*columns), path, ("card_id",) if "card_id" in columns else ())
        else:
            batch.select(*columns).write.mode("errorifexists").parquet(path)
        self.log.commit(key, path, version=0)
        return True

    def batch(self, key: str) -> DataFrame:
        """The rows committed under one key."""
        path = self.log.find(key)
        if path is None:
            raise KeyError(key)
        return self._read([path])

    def read(self) -> DataFrame:
        """The base table plus every committed batch."""
        batches = self._read(list(self.committed().values()))
        return self._read([self.base]).unionByName(batches) if self.base else batches

    def _read(self, paths: list[str]) -> DataFrame:
        schema = TABLES[self.table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


class TableVersions:
    """A table replaced as a whole; the latest committed version is the current one."""

    def __init__(self, spark: SparkSession, root: str, table: str, initial: str | None = None,
                 by_shop: bool = False):
        self.spark = spark
        self.table = table
        self.initial = initial
        self.by_shop = by_shop
        self.log = CommitLog(spark, root)

    def current_path(self) -> str | None:
        return self.log.latest()[1] or self.initial

    def write(self, df: DataFrame, label: str) -> str:
        """Write a new version to a fresh folder; it is not current until `commit`."""
        path = self.log.new_path(label)
        columns = TABLES[self.table].fieldNames()
        if self.by_shop:
            write_by_shop(df.select(*columns), path)
        else:
            df.select(*columns).write.mode("errorifexists").parquet(path)
        return path

    def commit(self, label: str, path: str) -> None:
        self.log.commit(label, path)

    def read_path(self, path: str) -> DataFrame:
        schema = TABLES[self.table]
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version of {self.table}")
        return self.read_path(path)

