"""Readers and writers at the edges of the jobs: source tables, registry, ledger, landing."""
