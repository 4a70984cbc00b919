"""Readers, ledger versioning and sinks."""
