"""Readers for tables, logs, entry streams and object stores, and their checkpoints."""
