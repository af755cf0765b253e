"""Sinks: append-only folders with commit records."""

__all__ = []
