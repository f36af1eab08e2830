"""The shop registry: typed load with 'never' watermarks as nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions import never_to_null
from cardmill.schemas import SHOP_COLUMNS, SHOPS
from cardmill.sources.tables import table_path

# The registry with its zero dates read as null, for the SQL statements of other results.
LOADED_SHOPS_SQL = """
SELECT shop_id, host, port, db_name,
       NULLIF(last_total_sync, TIMESTAMP '0001-01-01 00:00:00') AS last_total_sync,
       NULLIF(last_sync, TIMESTAMP '0001-01-01 00:00:00') AS last_sync,
       compact_every_days, delta_every_hours, source_type, status
FROM shops
"""

LOAD_SHOPS_SQL = LOADED_SHOPS_SQL


def check_registry_schema(found: DataFrame) -> None:
    """Fail unless the stored registry has the ten named columns with their declared types."""
    stored = {f.name: f.dataType for f in found.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        f"{stored[f.name].simpleString() if f.name in stored else 'nothing'}"
        for f in SHOPS.fields
        if stored.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError("shop registry does not match its schema: " + "; ".join(problems))


def load_shops(raw: DataFrame) -> DataFrame:
    """Registry rows with declared columns; the zero date that means never becomes null."""
    return raw.select(
        *[
            never_to_null(F.col(c)).alias(c) if c in ("last_total_sync", "last_sync") else F.col(c)
            for c in SHOP_COLUMNS
        ]
    )


def read_shops(spark: SparkSession, path: str, check_schema: bool = True) -> DataFrame:
    """Read a stored registry, check its schema, and load it."""
    if check_schema:
        check_registry_schema(spark.read.parquet(path))
    return load_shops(spark.read.schema(SHOPS).parquet(path).select(*SHOP_COLUMNS))


def read_shops_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shops(spark, table_path(tables_dir, "shops"))
