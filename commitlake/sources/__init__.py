"""Readers for the export tables, with their declared schemas."""

from commitlake.sources.exports import SCHEMAS, read_export, read_stream

__all__ = ["SCHEMAS", "read_export", "read_stream"]
