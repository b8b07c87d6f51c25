"""Column expressions shared by the operators (all built-in Spark functions)."""

from fleetscope.functions.text import html_escape, name_key, quote_name
from fleetscope.functions.times import legacy_datetime_stamp, month_file_name

__all__ = ["html_escape", "legacy_datetime_stamp", "month_file_name", "name_key", "quote_name"]
