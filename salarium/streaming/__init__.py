"""Incremental landing of delivered payroll files with Structured Streaming."""

from salarium.streaming.landing import land_new_deliveries

__all__ = ["land_new_deliveries"]
