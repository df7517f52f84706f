"""Readers of the landed tables and the distributed API fetcher."""

from chartsmith.sources.tables import read_table

__all__ = ["read_table"]
