"""Readers for the enrollment tables and for delimited extract text."""
from enrollkit.sources.tables import (
    enrollment_raw,
    enrollment_store,
    extract_files,
    extract_lines,
    read_table,
)

__all__ = [
    "enrollment_raw",
    "enrollment_store",
    "extract_files",
    "extract_lines",
    "read_table",
]
