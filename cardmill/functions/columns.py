"""Scalar column expressions: all built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill import rules
from cardmill.schemas import LINE_VALUE, PRICE


def as_ntz(value: datetime) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_never(col: Column) -> Column:
    """True where a registry watermark holds the zero date that means never."""
    return col == as_ntz(rules.NEVER)


def never_to_null(col: Column) -> Column:
    """The registry's zero date becomes null; other values pass unchanged."""
    return F.when(is_never(col), F.lit(None).cast("timestamp_ntz")).otherwise(col)


def signed_receipt_value(receipt_type: Column, amount: Column) -> Column:
    """A receipt's subtotal, negated for return types."""
    return F.when(receipt_type.isin(*rules.RETURN_RECEIPT_TYPES), -amount).otherwise(amount).cast(PRICE)


def line_value(price: Column, quantity: Column) -> Column:
    """Exact value of a cheque line: price times quantity, no sign rule."""
    return (price * quantity).cast(LINE_VALUE)


def seconds_of_day(ts: Column) -> Column:
    """Time of day of a zoneless timestamp, in microseconds since midnight."""
    return F.timestamp_diff("MICROSECOND", F.date_trunc("DAY", ts), ts)


def _micros(t: time) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def within_daily_range(ts: Column, start: time, end: time) -> Column:
    """Inclusive time-of-day range that wraps midnight when end < start.

    Equal bounds keep every time.
    """
    tod = seconds_of_day(ts)
    lo, hi = _micros(start), _micros(end)
    if lo == hi:
        return F.lit(True)
    if lo < hi:
        return tod.between(lo, hi)
    return (tod >= lo) | (tod <= hi)


def elapsed_at_least(as_of: datetime, since: Column, seconds: Column) -> Column:
    """as_of minus since is at least the given number of seconds, exact to the second."""
    return F.timestamp_diff("SECOND", since, as_ntz(as_of)) >= seconds


def status_label(status: Column) -> Column:
    """'<code> [<text>]' for a registry status code."""
    text = F.lit(rules.UNKNOWN_STATUS_TEXT)
    for code in sorted(rules.STATUS_TEXT, reverse=True):
        text = F.when(status == code, F.lit(rules.STATUS_TEXT[code])).otherwise(text)
    return F.format_string("%d [%s]", status, text)
