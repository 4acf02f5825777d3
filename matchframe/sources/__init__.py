"""Scans of the landed inputs: parquet tables, CSV exports and JSON feed documents."""

from matchframe.sources.tables import read_table

__all__ = ["read_table"]
