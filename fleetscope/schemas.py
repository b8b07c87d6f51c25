"""Explicit schemas of the exported telemetry tables.

Every reader uses these instead of inferring a schema, so a malformed or
partial export fails loudly (or lands in quarantine) instead of silently
changing column types. Times carry no zone: they are the servers' local
clock values, read as ``timestamp_ntz``.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TS = TimestampNTZType()

DB_SERVERS = _s(
    ("server_name", StringType()),
    ("is_active", BooleanType()),
    ("date_disabled", TS),
    ("comments", StringType()),
    ("date_captured", TS),
    ("captured_by", StringType()),
)

ADMIN_ALLOWLIST = _s(
    ("server_name", StringType()),
    ("login_name", StringType()),
    ("is_active", BooleanType()),
    ("date_disabled", TS),
    ("comments", StringType()),
    ("date_captured", TS),
    ("captured_by", StringType()),
)

SERVER_LOGINS = _s(
    ("server_name", StringType()),
    ("login_name", StringType()),
    ("sysadmin", BooleanType()),
    ("is_disabled", BooleanType()),
    ("date_captured", TS),
)

LOG_STATS = _s(
    ("log_backup_time", TS),
    ("log_truncation_holdup_reason", StringType()),
    ("total_log_size_mb", DoubleType()),
    ("total_vlf_count", LongType()),
)

DB_CATALOG = _s(
    ("server_name", StringType()),
    ("date_captured", TS),
    ("database_id", IntegerType()),
    ("name", StringType()),
    ("state", ShortType()),
    ("state_desc", StringType()),
    ("recovery_model", ShortType()),
    ("recovery_model_desc", StringType()),
    ("is_preferred_replica", BooleanType()),
    ("log_stats", LOG_STATS),
)

BACKUP_HISTORY = _s(
    ("backup_set_id", LongType()),
    ("server_name", StringType()),
    ("database_name", StringType()),
    ("type", StringType()),
    ("backup_start_date", TS),
    ("backup_finish_date", TS),
    ("backup_size", LongType()),
    ("is_copy_only", BooleanType()),
)

FILE_SNAPSHOTS = _s(
    ("server_name", StringType()),
    ("date_captured", TS),
    ("database_id", IntegerType()),
    ("file_id", IntegerType()),
    ("type_desc", StringType()),
    ("name", StringType()),
    ("physical_name", StringType()),
    ("num_of_reads", LongType()),
    ("num_of_bytes_read", LongType()),
    ("io_stall_read_ms", LongType()),
    ("num_of_writes", LongType()),
    ("num_of_bytes_written", LongType()),
    ("io_stall_write_ms", LongType()),
    ("io_stall", LongType()),
    ("size_on_disk_bytes", LongType()),
    ("vlf_sizes_mb", ArrayType(DoubleType(), True)),
)

RING_BUFFER_RECORDS = _s(
    ("server_name", StringType()),
    ("date_captured", TS),
    ("ms_ticks", LongType()),
    ("ring_buffer_type", StringType()),
    ("timestamp", LongType()),
    ("record", StringType()),
)

DDL_EVENTS = _s(
    ("event_id", LongType()),
    ("server_name", StringType()),
    ("event_group", StringType()),
    ("post_time", TS),
    ("original_login", StringType()),
    ("event_xml", StringType()),
)

AUDIT_EVENTS = _s(
    ("event_id", LongType()),
    ("server_name", StringType()),
    ("audit_file", StringType()),
    ("event_time", TS),
    ("action_group", StringType()),
    ("succeeded", BooleanType()),
    ("principal_name", StringType()),
    ("database_name", StringType()),
    ("statement", StringType()),
    ("record_bytes", LongType()),
)

ERRORLOG_LINES = _s(
    ("server_name", StringType()),
    ("log_file", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

INDEX_COLUMN = _s(
    ("column_id", IntegerType()),
    ("column_name", StringType()),
    ("index_column_id", IntegerType()),
    ("key_ordinal", IntegerType()),
    ("is_descending_key", BooleanType()),
    ("is_included_column", BooleanType()),
)

INDEX_PARTITION = _s(
    ("partition_id", LongType()),
    ("partition_number", IntegerType()),
    ("rows", LongType()),
    ("total_pages", LongType()),
)

INDEX_USAGE = _s(
    ("user_seeks", LongType()),
    ("user_scans", LongType()),
    ("user_lookups", LongType()),
    ("user_updates", LongType()),
    ("last_user_seek", TS),
    ("last_user_scan", TS),
    ("last_user_lookup", TS),
    ("last_user_update", TS),
)

INDEX_CATALOG = _s(
    ("server_name", StringType()),
    ("database_id", IntegerType()),
    ("schema_id", IntegerType()),
    ("schema_name", StringType()),
    ("object_id", IntegerType()),
    ("table_name", StringType()),
    ("object_type", StringType()),
    ("is_ms_shipped", BooleanType()),
    ("index_id", IntegerType()),
    ("index_name", StringType()),
    ("type_desc", StringType()),
    ("is_unique", BooleanType()),
    ("is_primary_key", BooleanType()),
    ("data_space_id", IntegerType()),
    ("data_space_name", StringType()),
    ("is_partition_scheme", BooleanType()),
    ("index_columns", ArrayType(INDEX_COLUMN, True)),
    ("partitions", ArrayType(INDEX_PARTITION, True)),
    ("usage", INDEX_USAGE),
    ("date_captured", TS),
)

AG_LISTENER = _s(
    ("dns_name", StringType()),
    ("port", IntegerType()),
    ("ip_configuration_string_from_cluster", StringType()),
)

AG_REPLICAS = _s(
    ("server_name", StringType()),
    ("group_id", StringType()),
    ("group_name", StringType()),
    ("synchronization_health_desc", StringType()),
    ("replica_id", StringType()),
    ("replica_server_name", StringType()),
    ("availability_mode_desc", StringType()),
    ("failover_mode_desc", StringType()),
    ("role_desc", StringType()),
    ("is_local", BooleanType()),
    ("listeners", ArrayType(AG_LISTENER, True)),
    ("date_captured", TS),
)

BACKUP_LSNS = _s(
    ("backup_set_id", LongType()),
    ("first_lsn", LongType()),
    ("last_lsn", LongType()),
    ("checkpoint_lsn", LongType()),
    ("differential_base_lsn", LongType()),
)

INDEX_USAGE_HISTORY = _s(
    ("server_name", StringType()),
    ("database_id", IntegerType()),
    ("object_id", IntegerType()),
    ("index_id", IntegerType()),
    ("user_seeks", LongType()),
    ("user_scans", LongType()),
    ("user_lookups", LongType()),
    ("user_updates", LongType()),
    ("date_captured", TS),
)

AG_REPLICA_STATES = _s(
    ("server_name", StringType()),
    ("group_id", StringType()),
    ("group_name", StringType()),
    ("replica_id", StringType()),
    ("is_local", BooleanType()),
    ("role_desc", StringType()),
    ("synchronization_health_desc", StringType()),
    ("date_captured", TS),
)

TABLES = {
    "db_servers": DB_SERVERS,
    "admin_allowlist": ADMIN_ALLOWLIST,
    "server_logins": SERVER_LOGINS,
    "db_catalog": DB_CATALOG,
    "backup_history": BACKUP_HISTORY,
    "file_snapshots": FILE_SNAPSHOTS,
    "ring_buffer_records": RING_BUFFER_RECORDS,
    "ddl_events": DDL_EVENTS,
    "audit_events": AUDIT_EVENTS,
    "errorlog_lines": ERRORLOG_LINES,
    "index_catalog": INDEX_CATALOG,
    "ag_replicas": AG_REPLICAS,
    "backup_lsns": BACKUP_LSNS,
    "index_usage_history": INDEX_USAGE_HISTORY,
    "ag_replica_states": AG_REPLICA_STATES,
}
