"""Generic DataFrame operators on keys, timestamps and metrics, with no weather-specific logic."""
