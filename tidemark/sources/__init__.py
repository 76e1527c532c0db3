"""Sources and sinks: typed table scans, CSV folders, the score store and
versioned datasets that readers only ever see whole."""

from tidemark.sources.tables import read_table, work_dir

__all__ = ["read_table", "work_dir"]
