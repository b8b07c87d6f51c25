"""fleetscope: fleet-wide database operations analytics on Spark.

Telemetry exported from many database servers (catalog snapshots, backup
history, file I/O counters, ring buffers, error logs, DDL and audit events,
login extracts and an approval list) is read as Parquet and turned into the
reports a database administration team runs: backup freshness, log-chain and
VLF health, I/O history with retention, index reports, CPU and memory
timelines, privileged-access reviews and security audit trails.

Operators take and return DataFrames; ``fleetscope.plans`` wires them to the
exported tables and to the tables they write.
"""

from datetime import datetime

DEFAULT_AS_OF = datetime(2027, 1, 1, 0, 0, 0)

__all__ = ["DEFAULT_AS_OF"]
