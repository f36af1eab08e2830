"""Typed readers of the source and central tables, one Parquet table per name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardmill.schemas import TABLES


class ReceiptTables(NamedTuple):
    """The four tables of the receipt layout, for all shops."""

    headers: DataFrame
    subtotals: DataFrame
    footers: DataFrame
    discounts: DataFrame


class ChequeTables(NamedTuple):
    """The four tables of the cheque layout, for all shops."""

    cheques: DataFrame
    lines: DataFrame
    line_discounts: DataFrame
    cards: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table below a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, columns bound by name."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit location with the declared schema of `name`."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_receipt_tables(spark: SparkSession, tables_dir: str) -> ReceiptTables:
    return ReceiptTables(*(read_table(spark, tables_dir, n) for n in (
        "receipt_headers", "receipt_subtotals", "receipt_footers", "receipt_discounts")))


def read_cheque_tables(spark: SparkSession, tables_dir: str) -> ChequeTables:
    return ChequeTables(*(read_table(spark, tables_dir, n) for n in (
        "cheques", "cheque_lines", "line_discounts", "cards")))
