"""Typed table scans and output sinks."""
