"""Readers and writers of the source tables, snapshots and exports."""

from pixledger.sources.tables import Sources, conform, read_parquet_sources, read_table

__all__ = ["Sources", "conform", "read_parquet_sources", "read_table"]
