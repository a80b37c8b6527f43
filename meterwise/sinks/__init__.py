"""Sinks: one headed CSV file per reporting period."""

__all__ = []
