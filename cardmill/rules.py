"""Business rules of the loyalty programme, as named constants."""

from __future__ import annotations

from datetime import datetime

# Receipt types that count toward card spend: sales add, returns subtract.
SALE_RECEIPT_TYPES = (0, 5, 8)
RETURN_RECEIPT_TYPES = (1, 4, 9, 10)
COUNTED_RECEIPT_TYPES = (0, 1, 4, 5, 8, 9, 10)

# A card whose lifetime balance is strictly above the threshold earns the percent.
TIER_THRESHOLD = 9999999
TIER_PERCENT = 5

# The registry stores "never synced" as this zero date.
NEVER = datetime(1, 1, 1)

# Registry status codes and their report texts.
STATUS_TEXT = {0: "inactive", 1: "unlocked", 2: "updating", 3: "error", 4: "connection error"}
UNKNOWN_STATUS_TEXT = "unknown"
STATUS_READY = 1
STATUS_UPDATING = 2
STATUS_FAILED = 3
STATUS_UNREACHABLE = 4

# Registry source types with an extractor, and their layout names.
RECEIPT_LAYOUT = 1
CHEQUE_LAYOUT = 2
LAYOUT_NAMES = {RECEIPT_LAYOUT: "receipt", CHEQUE_LAYOUT: "cheque"}

# Sync-step outcomes, in the order they apply when logged at the same instant.
OUTCOME_EVENTS = (
    "step_started",
    "full_written",
    "delta_written",
    "no_rows",
    "compacted",
    "step_failed",
    "full_query_failed",
    "unreachable",
    "nothing_due",
)
# The status each outcome leaves behind; nothing_due leaves the status alone.
OUTCOME_STATUS = {
    "step_started": STATUS_UPDATING,
    "full_written": STATUS_READY,
    "delta_written": STATUS_READY,
    "no_rows": STATUS_READY,
    "compacted": STATUS_READY,
    "step_failed": STATUS_FAILED,
    "full_query_failed": STATUS_FAILED,
    "unreachable": STATUS_UNREACHABLE,
}
# Outcomes that move the high-water mark, and those that also move the snapshot time.
OUTCOMES_MOVING_LAST_SYNC = ("full_written", "delta_written", "compacted")
OUTCOMES_MOVING_SNAPSHOT = ("full_written", "compacted")
FAILURE_OUTCOMES = ("step_failed", "full_query_failed")

# Evaluation time of the batch jobs unless a caller passes its own: the close of
# the current reporting period.
DEFAULT_AS_OF = datetime(2026, 7, 1)

# Registry rows are broadcast to every task only below this many rows.
MAX_BROADCAST_SHOPS = 200_000
