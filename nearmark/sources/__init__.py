"""Readers and writers: extract lines, CSV and split fields, survey points, sinks."""

from nearmark.sources.extracts import (
    csv_fields,
    read_delimited_files,
    read_extract_lines,
    split_fields,
    spread,
    string_schema,
)
from nearmark.sources.sinks import write_csv, write_table, write_text_lines
from nearmark.sources.survey import survey_anchor_points

__all__ = [
    "csv_fields",
    "read_delimited_files",
    "read_extract_lines",
    "split_fields",
    "spread",
    "string_schema",
    "survey_anchor_points",
    "write_csv",
    "write_table",
    "write_text_lines",
]
