"""Declared schemas of every table the jobs read or write, bound by column name."""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(12, 3)
LEDGER_AMOUNT = T.DecimalType(28, 5)
LINE_VALUE = T.DecimalType(31, 5)
BALANCE = T.DecimalType(38, 5)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOPS = _struct(
    ("shop_id", INT),
    ("host", STR),
    ("port", INT),
    ("db_name", STR),
    ("last_total_sync", TS),
    ("last_sync", TS),
    ("compact_every_days", INT),
    ("delta_every_hours", INT),
    ("source_type", INT),
    ("status", INT),
)

RECEIPT_HEADERS = _struct(("shop_id", INT), ("till_id", INT), ("receipt_id", LONG), ("receipt_type", INT))
RECEIPT_SUBTOTALS = _struct(("shop_id", INT), ("till_id", INT), ("receipt_id", LONG), ("amount", PRICE))
RECEIPT_FOOTERS = _struct(
    ("shop_id", INT), ("till_id", INT), ("receipt_id", LONG), ("result", INT), ("closed_at", TS)
)
RECEIPT_DISCOUNTS = _struct(
    ("shop_id", INT), ("till_id", INT), ("receipt_id", LONG), ("card_id", STR), ("deleted", INT)
)

CHEQUES = _struct(("shop_id", INT), ("cheque_id", LONG), ("operated_at", TS))
CHEQUE_LINES = _struct(
    ("shop_id", INT), ("line_id", LONG), ("cheque_id", LONG), ("price", PRICE), ("quantity", QUANTITY)
)
LINE_DISCOUNTS = _struct(("shop_id", INT), ("line_id", LONG), ("card_ref", LONG))
CARDS = _struct(("shop_id", INT), ("card_ref", LONG), ("card_id", STR), ("percent", INT))

LEDGER = _struct(("card_id", STR), ("amount", LEDGER_AMOUNT), ("shop_id", INT), ("batch_ts", TS))
TIERS = _struct(("card_id", STR), ("percent", INT), ("updated_at", TS))
SYNC_OUTCOMES = _struct(("shop_id", INT), ("event", STR), ("at", TS))

CYCLE_FAULTS = _struct(("shop_id", INT), ("step", STR))
RECEIPT_ARRIVALS = _struct(("shop_id", INT), ("till_id", INT), ("receipt_id", LONG), ("arrived_at", TS))
CHEQUE_ARRIVALS = _struct(("shop_id", INT), ("cheque_id", LONG), ("arrived_at", TS))
EXTRACT_RUNS = _struct(("shop_id", INT), ("kind", STR), ("ran_at", TS))

TRIP_PARTS = _struct(("card_id", STR), ("shop_id", INT), ("started_at", TS), ("ended_at", TS), ("purchases", LONG), ("amount", BALANCE))

TABLES: dict[str, T.StructType] = {
    "shops": SHOPS,
    "receipt_headers": RECEIPT_HEADERS,
    "receipt_subtotals": RECEIPT_SUBTOTALS,
    "receipt_footers": RECEIPT_FOOTERS,
    "receipt_discounts": RECEIPT_DISCOUNTS,
    "cheques": CHEQUES,
    "cheque_lines": CHEQUE_LINES,
    "line_discounts": LINE_DISCOUNTS,
    "cards": CARDS,
    "ledger": LEDGER,
    "tiers": TIERS,
    "sync_outcomes": SYNC_OUTCOMES,
    "cycle_faults": CYCLE_FAULTS,
    "receipt_arrivals": RECEIPT_ARRIVALS,
    "cheque_arrivals": CHEQUE_ARRIVALS,
    "extract_runs": EXTRACT_RUNS,
    "trip_parts": TRIP_PARTS,
}

RECEIPT_TABLES = ("receipt_headers", "receipt_subtotals", "receipt_footers", "receipt_discounts")
CHEQUE_TABLES = ("cheques", "cheque_lines", "line_discounts", "cards")

# Columns whose null makes a source row unusable: the join keys of each table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "receipt_headers": ("shop_id", "till_id", "receipt_id"),
    "receipt_subtotals": ("shop_id", "till_id", "receipt_id"),
    "receipt_footers": ("shop_id", "till_id", "receipt_id"),
    "receipt_discounts": ("shop_id", "till_id", "receipt_id", "deleted"),
    "cheques": ("shop_id", "cheque_id"),
    "cheque_lines": ("shop_id", "line_id", "cheque_id"),
    "line_discounts": ("shop_id", "line_id", "card_ref"),
    "cards": ("shop_id", "card_ref"),
}

SHOP_COLUMNS = SHOPS.fieldNames()
LEDGER_COLUMNS = LEDGER.fieldNames()
TIER_COLUMNS = TIERS.fieldNames()
