"""A layered data warehouse of hourly city weather, loaded and analysed with PySpark."""
