"""Layered models from raw readings to marts, and the jobs that keep them up to date."""
