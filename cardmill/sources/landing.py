"""Landing: copy source tables of all shops into shop-partitioned Parquet, quarantining bad rows.

Each table is read once with its declared schema and written once: rows whose
key columns are all present go to `outcome=landed`, the others to
`outcome=rejected`, both split into one folder per shop. The count report reads
only the folder names and file footers of what was written, so it costs no
second pass over the data. Every run writes a new version; the landing area's
commit log makes the newest complete version the current one, so a rerun
replaces its own output without deleting the old files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.schemas import KEY_COLUMNS, TABLES
from cardmill.sources.store import CommitLog
from cardmill.sources.tables import read_table

LANDED = "landed"
REJECTED = "rejected"
SALTS = 8

# Closing tables are sorted by time inside each shop folder, so that the time
# bounds of sync windows skip row groups; the others by their key.
SORT_ORDER = {"receipt_footers": ("closed_at",), "cheques": ("operated_at",)}


def key_missing(table: str) -> F.Column:
    """True for rows of `table` with a null in any of its key columns."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in KEY_COLUMNS[table]])


def land_table(df: DataFrame, table: str, path: str) -> None:
    """Write one table split by outcome and shop in a single pass.

    Rows are dealt out by a hash of the shop and a few bits of their key, so the source is
    read once and a hot shop is still spread over SALTS tasks.
    """
    outcome = F.when(key_missing(table), F.lit(REJECTED)).otherwise(F.lit(LANDED))
    keys = list(SORT_ORDER.get(table, [c for c in KEY_COLUMNS[table] if c != "shop_id"]))
    (df.withColumn("outcome", outcome)
       .repartition("outcome", "shop_id", F.pmod(F.xxhash64(*KEY_COLUMNS[table]), F.lit(SALTS)))
       .sortWithinPartitions("outcome", "shop_id", *keys)
       .write.mode("errorifexists").partitionBy("outcome", "shop_id").parquet(path))


class LandingArea:
    """Versions of landed tables below one root, one commit log per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{table}")

    def land(self, df: DataFrame, table: str) -> str:
        log = self._log(table)
        path = log.new_path(table)
        land_table(df, table, path)
        log.commit(table, path)
        return path

    def current(self, table: str) -> str:
        path = self._log(table).latest()[1]
        if path is None:
            raise FileNotFoundError(f"{table} has not been landed below {self.root}")
        return path

    def _read(self, table: str) -> DataFrame:
        schema = TABLES[table]
        return (self.spark.read.parquet(self.current(table))
                .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "outcome"))

    def landed(self, table: str) -> DataFrame:
        """The landed rows of a table, with its declared columns."""
        return self._read(table).filter(F.col("outcome") == LANDED).drop("outcome")

    def quarantine(self, table: str) -> DataFrame:
        """The rejected rows of a table, with the table's name."""
        return (self._read(table).filter(F.col("outcome") == REJECTED).drop("outcome")
                .withColumn("table_name", F.lit(table)))

    def counts(self, table: str) -> DataFrame:
        """Rows in, landed and rejected per shop, from the written folders."""
        written = self.spark.read.parquet(self.current(table)).select("outcome", "shop_id")
        return written.groupBy("shop_id").agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(F.when(F.col("outcome") == LANDED, 1)).alias("rows_landed"),
            F.count(F.when(F.col("outcome") == REJECTED, 1)).alias("rows_rejected"),
        ).select(F.lit(table).alias("table_name"), F.col("shop_id").cast("int"), "rows_in", "rows_landed",
                 "rows_rejected")


def land_tables(spark: SparkSession, tables_dir: str, tables: tuple[str, ...], area: LandingArea) -> DataFrame:
    """Land the named tables and return the per-table, per-shop count report."""
    for table in tables:
        area.land(read_table(spark, tables_dir, table), table)
    return reduce(DataFrame.unionByName, [area.counts(t) for t in tables])
