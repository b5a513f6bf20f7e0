"""Snapshots, queries and audits for the SCD Type 2 history of the city statistics."""
