"""Column expressions shared by the operators."""

from cardmill.functions.columns import (
    as_ntz,
    elapsed_at_least,
    is_never,
    line_value,
    never_to_null,
    seconds_of_day,
    signed_receipt_value,
    status_label,
    within_daily_range,
)

__all__ = [
    "as_ntz",
    "elapsed_at_least",
    "is_never",
    "line_value",
    "never_to_null",
    "seconds_of_day",
    "signed_receipt_value",
    "status_label",
    "within_daily_range",
]
