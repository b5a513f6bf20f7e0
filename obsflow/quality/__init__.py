"""Data quality tests and audits that identify unreliable readings."""
