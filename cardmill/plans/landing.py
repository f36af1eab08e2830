"""Landing jobs for both layouts, with their data-quality reports kept beside the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmill.operators.quality import cheque_dropouts as cheque_dropout_report
from cardmill.operators.quality import receipt_dropouts as receipt_dropout_report
from cardmill.schemas import CHEQUE_TABLES, RECEIPT_TABLES
from cardmill.session import new_run_dir
from cardmill.sources.landing import LandingArea, land_tables
from cardmill.sources.tables import ChequeTables, ReceiptTables


def run_landing(spark: SparkSession, tables_dir: str, layout: str, root: str) -> dict[str, str]:
    """Land one layout's four tables below `root`; write the count report and the drop-out
    report beside them. Returns the report locations."""
    area = LandingArea(spark, f"{root}/tables")
    names = RECEIPT_TABLES if layout == "receipt" else CHEQUE_TABLES
    reports = {"counts": f"{root}/reports/{layout}_landing_counts",
               "dropouts": f"{root}/reports/{layout}_dropouts"}
    land_tables(spark, tables_dir, names, area).coalesce(1).write.mode("errorifexists").parquet(reports["counts"])
    landed = [area.landed(n) for n in names]
    dropouts = (receipt_dropout_report(ReceiptTables(*landed)) if layout == "receipt"
                else cheque_dropout_report(ChequeTables(*landed)))
    dropouts.write.mode("errorifexists").parquet(reports["dropouts"])
    return reports


def land_receipt_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the receipt-layout tables of all shops; returns counts per table and shop."""
    reports = run_landing(spark, tables_dir, "receipt", new_run_dir(spark, "landing"))
    return spark.read.parquet(reports["counts"])


def land_cheque_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the cheque-layout tables of all shops; returns counts per table and shop."""
    reports = run_landing(spark, tables_dir, "cheque", new_run_dir(spark, "landing"))
    return spark.read.parquet(reports["counts"])


def receipt_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts dropping out of the receipt join, reported beside the landed tables."""
    reports = run_landing(spark, tables_dir, "receipt", new_run_dir(spark, "landing"))
    return spark.read.parquet(reports["dropouts"])


def cheque_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheque lines and discounts dropping out of the cheque join, reported beside the landed tables."""
    reports = run_landing(spark, tables_dir, "cheque", new_run_dir(spark, "landing"))
    return spark.read.parquet(reports["dropouts"])


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
def _counts_sql(table: str, keys: tuple[str, ...]) -> str:
    bad = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, shop_id, COUNT(*) AS rows_in, "
            f"COUNT(*) FILTER (WHERE NOT ({bad})) AS rows_landed, COUNT(*) FILTER (WHERE {bad}) AS rows_rejected "
            f"FROM {table} GROUP BY shop_id")


LAND_RECEIPT_TABLES_SQL = "\nUNION ALL\n".join([
    _counts_sql("receipt_headers", ("shop_id", "till_id", "receipt_id")),
    _counts_sql("receipt_subtotals", ("shop_id", "till_id", "receipt_id")),
    _counts_sql("receipt_footers", ("shop_id", "till_id", "receipt_id")),
    _counts_sql("receipt_discounts", ("shop_id", "till_id", "receipt_id", "deleted")),
])

LAND_CHEQUE_TABLES_SQL = "\nUNION ALL\n".join([
    _counts_sql("cheques", ("shop_id", "cheque_id")),
    _counts_sql("cheque_lines", ("shop_id", "line_id", "cheque_id")),
    _counts_sql("line_discounts", ("shop_id", "line_id", "card_ref")),
    _counts_sql("cards", ("shop_id", "card_ref")),
])
