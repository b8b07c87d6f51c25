"""Readers for exported telemetry: typed table scans and capture selection."""

from fleetscope.sources.errorlog_files import read_errorlog_files
from fleetscope.sources.tables import latest_capture, read_table, snapshot_scan, table_path

__all__ = ["latest_capture", "read_errorlog_files", "read_table", "snapshot_scan", "table_path"]
