"""Readers: parquet tables, landed CSV drops and feature manifests."""

from riskloom.sources.tables import read_table, ENCOUNTER_SCHEMA, ENCOUNTER_COLUMNS

__all__ = ["read_table", "ENCOUNTER_SCHEMA", "ENCOUNTER_COLUMNS"]
