"""Writers for the tables the jobs maintain (Parquet and CSV folders)."""

from fleetscope.sinks.days import DayTable
from fleetscope.sinks.tables import append_table, overwrite_table, read_current, read_written, replace_table, time_clustered

__all__ = ["DayTable", "append_table", "overwrite_table", "read_current", "read_written", "replace_table", "time_clustered"]
