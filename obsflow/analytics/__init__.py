"""Weather reports built from the readings and their daily aggregates."""
