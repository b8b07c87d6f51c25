"""Security audit log from DDL events.

Server- and database-level security DDL events carry an ``EVENT_INSTANCE``
XML payload. The log keeps the event's time and login from the export
envelope and six fields from the payload, cut to the log's column sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.xml import cut_after, first, guarded_text, parse_xml, well_formed

SECURITY_GROUPS = ("DDL_SERVER_SECURITY_EVENTS", "DDL_DATABASE_SECURITY_EVENTS")

# Payload fields and the log column sizes they are cut to.
FIELDS = {
    "event_type": ("EventType", 256),
    "schema_name": ("SchemaName", 128),
    "object_name": ("ObjectName", 128),
    "object_type": ("ObjectType", 120),
    "database_name": ("DatabaseName", 128),
}
COMMAND_LIMIT = 5000

_EVENT_SCHEMA = ", ".join(f"{tag} array<string>" for tag, _ in FIELDS.values())


def security_events(ddl_events: DataFrame) -> DataFrame:
    """DDL events of the server and database security groups."""
    return ddl_events.filter(F.col("event_group").isin(*SECURITY_GROUPS))


def security_event_log(ddl_events: DataFrame) -> DataFrame:
    """One row per distinct security event: envelope time and login plus the parsed payload fields."""
    return parse_security_events(security_events(ddl_events).dropDuplicates(["event_id"]))


def parse_security_events(events: DataFrame) -> DataFrame:
    """Log rows for security events, one per input row: envelope time and login plus payload fields."""
    doc = cut_after(F.col("event_xml"), "</EVENT_INSTANCE>")
    parsed = events.select("event_id", "server_name", "post_time", "original_login", doc.alias("doc")).select(
        "*", parse_xml(F.col("doc"), _EVENT_SCHEMA).alias("x")
    )
    ok = well_formed(F.col("x"))
    fields = [
        F.when(ok, F.substring(first(F.col(f"x.{tag}")), 1, size)).alias(name) for name, (tag, size) in FIELDS.items()
    ]
    command = F.substring(guarded_text(ok, F.col("doc"), "EVENT_INSTANCE/TSQLCommand"), 1, COMMAND_LIMIT)
    return parsed.select(
        "event_id",
        "server_name",
        "post_time",
        F.col("original_login").alias("login_name"),
        *fields,
        command.alias("tsql_command"),
    )

