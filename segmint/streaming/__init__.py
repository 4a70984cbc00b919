"""Structured Streaming jobs that keep the ledger and its totals current."""
