"""Fleet scorecard job: one line per inventoried server from all exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import DEFAULT_AS_OF
from fleetscope.operators import backups, compliance, telemetry
from fleetscope.operators.scorecard import fleet_server_scorecard as _scorecard
from fleetscope.sources import read_table


def fleet_server_scorecard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Health line per server: backups, unapproved admins, peak CPU and audit volume."""
    servers = read_table(spark, root, "db_servers")
    freshness = backups.backup_freshness(read_table(spark, root, "db_catalog"), read_table(spark, root, "backup_history"), as_of)
    observed = compliance.observed_admins(servers, read_table(spark, root, "server_logins"), as_of)
    unapproved = compliance.unapproved_admins(observed, compliance.approved_pairs(read_table(spark, root, "admin_allowlist")))
    timeline = telemetry.cpu_memory_timeline(read_table(spark, root, "ring_buffer_records"))
    return _scorecard(servers, freshness, unapproved, timeline, read_table(spark, root, "audit_events"))
