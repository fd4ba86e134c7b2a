"""Readers of the warehouse inputs: stored tables, landed JSON log lines and rate payloads."""

from gameledger.sources.tables import read_table

__all__ = ["read_table"]
