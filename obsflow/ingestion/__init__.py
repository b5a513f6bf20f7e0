"""Ingestion of data from every source into the raw table, and reports on those loads."""
