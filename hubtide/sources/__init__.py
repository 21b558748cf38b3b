"""Readers: hourly lake files (strict schema, lenient parsing) and stored
Parquet tables."""

from hubtide.sources.lake import (day_folder, parse_lines, scan_day, scan_days,
                                  scan_events, scan_hours, scan_lines,
                                  scan_permissive)
from hubtide.sources.tables import read_activity, read_table

__all__ = ["day_folder", "parse_lines", "scan_day", "scan_days", "scan_events",
           "scan_hours", "scan_lines", "scan_permissive", "read_activity",
           "read_table"]
