"""Readers and writers: Parquet sources, CSV staging and export, JDBC databases."""

from paddock.sources.tables import DECLARED_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES, Sources, read_sources, read_table, source_schema

__all__ = ["DECLARED_KEYS", "SOURCE_SCHEMAS", "SOURCE_TABLES", "Sources", "read_sources", "read_table", "source_schema"]
