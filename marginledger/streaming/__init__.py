"""Incremental (Structured Streaming) maintenance of the ledgers."""
