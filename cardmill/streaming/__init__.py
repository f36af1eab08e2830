"""Structured Streaming jobs: ledger accruals from closings, and tiers from ledger entries."""
