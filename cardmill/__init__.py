"""cardmill: loyalty-card spend analytics on Spark.

Point-of-sale data of many shops, in two layouts, becomes per-card spend totals
in a central ledger; the ledger is compacted per shop, each shop's sync state is
tracked in a registry, and cards whose chain-wide spend passes a threshold earn
a discount tier. Every step is a DataFrame plan over all shops at once.
"""

__all__ = ["rules", "schemas", "session"]
