"""Structured Streaming jobs that incrementally update warehouse tables.

Corrections can arrive weeks late, so no job uses a watermark and late data is never dropped. The
final tables are independent of arrival order, micro-batch boundaries and restarts.
"""
