"""Read-only jobs over the source tables, the registry and the ledger.

Each function reads the tables it needs from `tables_dir` with declared schemas
and returns the result as a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.operators import card_use as cu
from cardmill.operators import cheques as ch
from cardmill.operators import discounts as ds
from cardmill.operators import downtime as dt
from cardmill.operators import households as hh
from cardmill.operators import ledger as lg
from cardmill.operators import quality as qa
from cardmill.operators import receipts as rc
from cardmill.operators import registry as rg
from cardmill.operators import returning as rt
from cardmill.operators import shifts as sh
from cardmill.operators import spend as sp
from cardmill.operators import tiers as tr
from cardmill.operators import windows as wn
from cardmill.session import new_run_dir, share_package
from cardmill.sources.registry import read_shops_table
from cardmill.sources.ledger import read_ledger
from cardmill.sources.tables import read_cheque_tables, read_receipt_tables, read_table, table_path

AS_OF = rules.DEFAULT_AS_OF
#: The start of the current quarter, for which win-back offers are planned.
QUARTER_START = datetime(2026, 4, 1)
NIGHT_START, NIGHT_END = time(22, 0, 0), time(6, 0, 0)


# Receipt layout.

def join_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.join_receipts(read_receipt_tables(spark, tables_dir))


def eligible_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.eligible_receipts(rc.join_receipts(read_receipt_tables(spark, tables_dir)))


def signed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.signed_amounts(rc.eligible_receipts(rc.join_receipts(read_receipt_tables(spark, tables_dir))))


def receipt_totals_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.receipt_totals_full(read_receipt_tables(spark, tables_dir))


def receipt_totals_delta(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return rc.receipt_totals_delta(read_receipt_tables(spark, tables_dir), read_shops_table(spark, tables_dir), as_of)


def in_sync_window(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return wn.in_sync_window(read_table(spark, tables_dir, "receipt_footers"), "closed_at",
                             read_shops_table(spark, tables_dir), as_of)


def in_daily_hours(spark: SparkSession, tables_dir: str, start: time = NIGHT_START, end: time = NIGHT_END
                   ) -> DataFrame:
    return wn.in_daily_hours(read_table(spark, tables_dir, "receipt_footers"), "closed_at", start, end)


def night_spend_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.night_spend_by_shop(read_receipt_tables(spark, tables_dir), (NIGHT_START, NIGHT_END))


def fanout_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.fanout_receipts(read_receipt_tables(spark, tables_dir))


# Cheque layout.

def line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.line_amounts(read_table(spark, tables_dir, "cheque_lines"))


def join_cheques(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.join_cheques(read_cheque_tables(spark, tables_dir))


def cheque_totals_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.cheque_totals_full(read_cheque_tables(spark, tables_dir))


def cheque_totals_delta(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return ch.cheque_totals_delta(read_cheque_tables(spark, tables_dir), read_shops_table(spark, tables_dir), as_of)


def barcode_percent_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.barcode_percent_conflicts(read_table(spark, tables_dir, "cards"))


# Both layouts.

def earned_discount_cards(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return sp.earned_discount_cards(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir),
                                    as_of)


def cross_layout_card_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.cross_layout_card_spend(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


def shop_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.shop_spend_summary(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


def daily_card_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.daily_card_spend(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


def approx_distinct_cards_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.approx_distinct_cards_per_shop(read_receipt_tables(spark, tables_dir),
                                             read_cheque_tables(spark, tables_dir))


def edge_double_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.edge_double_counts(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir),
                                 read_shops_table(spark, tables_dir))


def card_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.card_retention(_card_events(spark, tables_dir))


def shared_card_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.shared_card_use(_card_events(spark, tables_dir))


def tier_discount_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the discount costs. Its steps read the card events several times, so they are joined and written once."""
    events = f"{new_run_dir(spark, 'discount-cost')}/events"
    _card_events(spark, tables_dir).select("shop_id", "card_id", "at", "value").write.parquet(events)
    return cu.tier_discount_cost(spark.read.parquet(events))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.late_events(
        read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir),
        *(read_table(spark, tables_dir, name) for name in ("receipt_arrivals", "cheque_arrivals", "extract_runs")))


def late_arrival_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.late_arrival_spend(late_events(spark, tables_dir))


def _card_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.card_events(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


# Registry.

def load_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shops_table(spark, tables_dir)


def active_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.active_shops(read_shops_table(spark, tables_dir))


def route_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.route_by_layout(read_shops_table(spark, tables_dir))


def for_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of the ready cheque-layout shops."""
    shops = read_shops_table(spark, tables_dir)
    chosen = shops.filter((F.col("status") == rules.STATUS_READY) & (F.col("source_type") == rules.CHEQUE_LAYOUT))
    return rg.for_shops(_ledger(spark, tables_dir), chosen)


def shop_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return rg.shop_freshness(read_shops_table(spark, tables_dir), as_of)


def shop_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.shop_status_report(read_shops_table(spark, tables_dir))


def registry_anomalies(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return rg.registry_anomalies(read_shops_table(spark, tables_dir), as_of)


def apply_sync_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.apply_sync_outcomes(read_shops_table(spark, tables_dir), read_table(spark, tables_dir, "sync_outcomes"))


def shop_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.shop_failure_report(read_table(spark, tables_dir, "sync_outcomes"))


# Ledger and tiers.

def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(tables_dir, "ledger"))


def card_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.card_balances(_ledger(spark, tables_dir))


def shop_card_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.shop_card_balances(_ledger(spark, tables_dir))


def ledger_duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.ledger_duplicate_entries(_ledger(spark, tables_dir))


def card_shop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.card_shop_reach(_ledger(spark, tables_dir))


def top_cards_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.top_cards_by_balance(_ledger(spark, tables_dir), 100)


def approx_balance_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.approx_balance_percentiles(_ledger(spark, tables_dir))


def threshold_crossing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.threshold_crossing_dates(_ledger(spark, tables_dir))


def ledger_since_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.ledger_since_snapshot(_ledger(spark, tables_dir), read_shops_table(spark, tables_dir))


def rollup_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.rollup_deltas(_ledger(spark, tables_dir), read_shops_table(spark, tables_dir))


def rollup_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.rollup_snapshot(_ledger(spark, tables_dir), read_shops_table(spark, tables_dir))


def prune_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.prune_deltas(_ledger(spark, tables_dir), read_shops_table(spark, tables_dir))


def prune_before_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.prune_before_snapshot(_ledger(spark, tables_dir), read_shops_table(spark, tables_dir))


def qualifying_cards(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return tr.qualifying_cards(_ledger(spark, tables_dir), as_of)


def tier_changes(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return tr.tier_changes(_ledger(spark, tables_dir), read_table(spark, tables_dir, "tiers"), as_of)


def card_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.card_spelling_variants(_ledger(spark, tables_dir))


def future_dated_spend(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return sp.future_dated_spend(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir), as_of)


def shop_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.shop_daily_spend(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


def return_share_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.return_share_by_shop(read_receipt_tables(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.card_events(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))


def card_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cards that are used together, to address a family once."""
    return hh.card_households(_events(spark, tables_dir))


def discount_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discount each card was entitled to at each purchase, to check what tills granted."""
    changes = ds.discount_changes(read_table(spark, tables_dir, "ledger"), read_table(spark, tables_dir, "tiers"))
    return ds.discount_in_force(_events(spark, tables_dir), changes)


def card_return_chances(spark: SparkSession, tables_dir: str, as_of: datetime = QUARTER_START) -> DataFrame:
    """How likely each card is to be used in the quarter from as_of, to win customers back in time."""
    return rt.card_return_chances(_events(spark, tables_dir), as_of)


def shop_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each shop could not be synced."""
    return dt.shop_downtime(read_table(spark, tables_dir, "sync_outcomes"))


def shop_spend_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady spend per shop; a new one begins where the level changed for good."""
    share_package(spark)
    return sh.shop_spend_shifts(_events(spark, tables_dir))


def spend_by_every_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card spend by layout, shop and month with all totals, for drilling down."""
    return sp.spend_by_every_level(read_receipt_tables(spark, tables_dir), read_cheque_tables(spark, tables_dir))
