"""Incremental maintenance of the fleet store as invoice lines arrive (Structured Streaming)."""
