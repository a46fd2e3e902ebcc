"""Readers and writers for the raw line tables and the typed tables."""

from carelake.sources.feeds import (
    LINE_COLUMNS,
    publish,
    read_feed,
    scan_text_lines,
    table_path,
)

__all__ = ["LINE_COLUMNS", "publish", "read_feed", "scan_text_lines", "table_path"]
