"""Spatial reports that relate a city to its region and neighbouring cities."""
