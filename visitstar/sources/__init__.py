"""Readers for the inputs: backlog lines, lake and star tables, message streams."""

from visitstar.sources.readers import (
    read_table,
    read_visit_files,
    read_visit_lines,
    stream_path,
    stream_table,
)

__all__ = ["read_table", "read_visit_files", "read_visit_lines", "stream_path", "stream_table"]
