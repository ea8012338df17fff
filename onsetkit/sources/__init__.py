"""Readers with declared schemas, ingestion with quarantine, and cohort import."""

from onsetkit.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
