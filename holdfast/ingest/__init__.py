"""Ingestion of landing JSON records into the raw tables: validation, loading and merging."""
