"""Index reports from the fleet's index catalog.

``index_catalog`` has one row per index with its columns, partitions and
usage counters nested inside the row. Every per-index result here is
computed inside that row with higher-order array functions, so these
operators are narrow (no shuffle) however large the catalog; only
:func:`duplicate_indexes` and :func:`usage_growth` group across rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import DEFAULT_AS_OF
from fleetscope.functions.times import moment
from fleetscope.functions import quote_name

INDEX_KEY = ["server_name", "database_id", "object_id", "index_id"]
USAGE_COUNTERS = ["user_seeks", "user_scans", "user_lookups", "user_updates"]
USAGE_TIMES = ["last_user_seek", "last_user_scan", "last_user_lookup", "last_user_update"]


def pages_to_mb(pages: Column) -> Column:
    """8 KB pages as MB rounded half up to two places, ``decimal(18,2)`` (255 pages is 1.99)."""
    return F.round(pages.cast("decimal(30,0)") * F.lit(8) / F.lit(1024), 2).cast("decimal(18,2)")


def _user_tables(catalog: DataFrame) -> DataFrame:
    return catalog.filter((F.col("object_type") == "U") & ~F.col("is_ms_shipped"))


def _is_key(c: Column) -> Column:
    return ~F.coalesce(c["is_included_column"], F.lit(False))


def _is_included(c: Column) -> Column:
    return F.coalesce(c["is_included_column"], F.lit(False))


def _joined(items: Column) -> Column:
    """Sorted (ordinal, text) structs joined by ', '; an empty list is null."""
    return F.nullif(F.array_join(F.transform(F.array_sort(items), lambda s: s["t"]), ", "), F.lit(""))


def key_columns(cols: Column | None = None) -> Column:
    """Key columns in key_ordinal order as ``[name] ASC`` / ``[name] DESC``, joined by ', '."""
    cols = F.col("index_columns") if cols is None else cols
    keyed = F.transform(
        F.filter(cols, _is_key),
        lambda c: F.struct(
            c["key_ordinal"].alias("o"),
            F.concat(quote_name(c["column_name"]), F.when(c["is_descending_key"], " DESC").otherwise(" ASC")).alias("t"),
        ),
    )
    return _joined(keyed)


def included_columns(cols: Column | None = None) -> Column:
    """Included columns in index_column_id order, bracket-quoted, joined by ', '."""
    cols = F.col("index_columns") if cols is None else cols
    inc = F.transform(
        F.filter(cols, _is_included),
        lambda c: F.struct(c["index_column_id"].alias("o"), quote_name(c["column_name"]).alias("t")),
    )
    return _joined(inc)


def index_keys(cols: Column | None = None) -> Column:
    """Key column names in key_ordinal order, a descending one followed by ``(-)``."""
    cols = F.col("index_columns") if cols is None else cols
    keyed = F.transform(
        F.filter(cols, _is_key),
        lambda c: F.struct(
            c["key_ordinal"].alias("o"),
            F.concat(c["column_name"], F.when(c["is_descending_key"], "(-)").otherwise("")).alias("t"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["t"]), ", ")


def index_description() -> Column:
    """``<type in lower case>[, unique][, primary key] located on <data space>``."""
    return F.concat(
        F.lower("type_desc"),
        F.when(F.col("is_unique"), ", unique").otherwise(""),
        F.when(F.col("is_primary_key"), ", primary key").otherwise(""),
        F.lit(" located on "),
        F.col("data_space_name"),
    )


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def size_groups(parts: Column | None = None) -> Column:
    """Partitions grouped by their row count: array of (rows, pages) with pages summed per count.

    Partitions are sorted by row count, and each run of equal counts is summed
    once, so the time grows in line with the partitions of an index.
    """
    parts = F.col("partitions") if parts is None else parts
    pages = lambda p: F.coalesce(p["total_pages"], F.lit(0).cast("long"))
    ordered = F.array_sort(F.transform(parts, lambda p: F.struct(p["rows"].alias("rows"), pages(p).alias("pages"))))

    def grouped(s: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(s)), lambda i: i < F.size(s))
        begins = F.filter(places, lambda i: (i == 0) | ~F.get(s, i)["rows"].eqNullSafe(F.get(s, i - 1)["rows"]))
        return _bound(
            begins,
            lambda at: F.transform(
                at,
                lambda i, n: F.struct(
                    F.get(s, i)["rows"].alias("rows"),
                    F.aggregate(
                        F.slice(s, i + 1, F.coalesce(F.get(at, n + 1), F.size(s)) - i), F.lit(0).cast("long"), lambda acc, p: acc + p["pages"]
                    ).alias("pages"),
                ),
            ),
        )

    return _bound(ordered, grouped)


def index_size(catalog: DataFrame) -> DataFrame:
    """Size in MB per index and distinct partition row count, on user tables not vendor-shipped."""
    grouped = _user_tables(catalog).select(
        "server_name",
        "database_id",
        "schema_name",
        "table_name",
        "object_id",
        "index_id",
        "index_name",
        F.explode(size_groups()).alias("g"),
    )
    return grouped.select(
        "server_name",
        "database_id",
        "schema_name",
        "table_name",
        "object_id",
        "index_id",
        "index_name",
        F.col("g.rows").alias("rows"),
        pages_to_mb(F.col("g.pages")).alias("size_mb"),
    )


def index_column_lists(catalog: DataFrame) -> DataFrame:
    """Type, ordered key list with directions and included column list per non-heap index."""
    return catalog.filter((F.col("index_id") > 0) & ~F.col("is_ms_shipped")).select(
        *INDEX_KEY,
        "table_name",
        "index_name",
        "type_desc",
        key_columns().alias("key_columns"),
        included_columns().alias("included_columns"),
    )


def index_definitions(catalog: DataFrame) -> DataFrame:
    """Name, description and key list of every non-heap index on user tables, all tables at once."""
    return _user_tables(catalog).filter(F.col("index_id") > 0).select(
        "server_name",
        "database_id",
        "schema_name",
        "table_name",
        "object_id",
        "index_id",
        "index_name",
        index_description().alias("index_description"),
        index_keys().alias("index_keys"),
    )


def index_usage(catalog: DataFrame) -> DataFrame:
    """Usage counters and last-use times of used non-heap indexes on user tables."""
    return catalog.filter(
        (F.col("object_type") == "U") & (F.col("index_id") != 0) & F.col("usage").isNotNull()
    ).select(*INDEX_KEY, *[F.col(f"usage.{c}").alias(c) for c in USAGE_COUNTERS + USAGE_TIMES])


def _detail_rows(catalog: DataFrame) -> DataFrame:
    return _user_tables(catalog).filter(F.col("index_id") > 0).select("*", F.explode(size_groups()).alias("g"))


def index_details(catalog: DataFrame) -> DataFrame:
    """Index definitions with row count and whole-MB size (two-place MB with the fraction cut off)."""
    return _detail_rows(catalog).select(
        "server_name",
        "database_id",
        "schema_name",
        "table_name",
        "object_id",
        "index_id",
        "index_name",
        F.col("g.rows").alias("rows"),
        pages_to_mb(F.col("g.pages")).cast("long").alias("size_mb"),
        index_description().alias("index_description"),
        index_keys().alias("index_keys"),
    )


def index_report(catalog: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fleet index report: size, rows, usage, description, keys and included columns per index."""
    return (
        _detail_rows(catalog)
        .filter(F.col("index_name").isNotNull())
        .select(
            "server_name",
            "database_id",
            "schema_name",
            "table_name",
            "index_name",
            F.col("g.rows").alias("rows"),
            pages_to_mb(F.col("g.pages")).cast("long").alias("size_mb"),
            *[F.col(f"usage.{c}").alias(c) for c in USAGE_COUNTERS + USAGE_TIMES],
            index_description().alias("index_description"),
            index_keys().alias("index_keys"),
            included_columns().alias("included_columns"),
            moment(as_of).alias("date_captured"),
        )
    )


def _partition_total(field: str) -> Column:
    """Sum of a counter over all partitions of an index."""
    return F.aggregate("partitions", F.lit(0).cast("long"), lambda acc, p: acc + F.coalesce(p[field], F.lit(0).cast("long")))


def _is_optional() -> Column:
    """Indexes that only serve reads: no heap, no clustered index, nothing that keeps values unique."""
    return (F.col("index_id") > 1) & ~F.col("is_unique") & ~F.col("is_primary_key")


def _is_unread() -> Column:
    """No read since the server last started."""
    reads = F.col("usage.user_seeks") + F.col("usage.user_scans") + F.col("usage.user_lookups")
    return F.col("usage").isNull() | (reads == 0)


def unused_indexes(catalog: DataFrame) -> DataFrame:
    """Nonclustered, non-unique indexes that are maintained but never read, with their size."""
    return _user_tables(catalog).filter(_is_optional() & _is_unread()).select(
        "server_name",
        "database_id",
        "schema_name",
        "table_name",
        "object_id",
        "index_id",
        "index_name",
        F.coalesce(F.col("usage.user_updates"), F.lit(0).cast("long")).alias("user_updates"),
        _partition_total("rows").alias("total_rows"),
        pages_to_mb(_partition_total("total_pages")).alias("size_mb"),
    )


def duplicate_indexes(catalog: DataFrame) -> DataFrame:
    """Indexes of one table sharing the same key columns, order and directions."""
    lists = index_column_lists(catalog)
    return (
        lists.groupBy("server_name", "database_id", "object_id", "key_columns")
        .agg(
            F.min("table_name").alias("table_name"),
            F.array_sort(F.collect_list("index_name")).alias("index_names"),
            F.count(F.lit(1)).alias("index_count"),
        )
        .filter(F.col("index_count") >= 2)
        .select("server_name", "database_id", "object_id", "table_name", "key_columns", "index_names", "index_count")
    )


def filegroup_map(catalog: DataFrame) -> DataFrame:
    """Filegroup of every table and index of type U whose data space is a filegroup."""
    return catalog.filter((F.col("object_type") == "U") & ~F.col("is_partition_scheme")).select(
        "server_name",
        "database_id",
        "schema_name",
        "table_name",
        "index_name",
        "index_id",
        F.col("data_space_name").alias("filegroup_name"),
    )


def _growth(captures: DataFrame) -> DataFrame:
    """Reads and updates that each index gained between its captures, added up across server restarts.

    Counters start again from zero when a server restarts. So where any of the
    four is lower than in the capture before, the new values are the gain.
    """
    order = Window.partitionBy(*INDEX_KEY).orderBy("date_captured")
    before = {c: F.lag(c).over(order) for c in USAGE_COUNTERS}
    restarted = reduce(or_, [F.col(c) < before[c] for c in USAGE_COUNTERS])
    gained = {c: F.when(restarted, F.col(c)).otherwise(F.col(c) - before[c]) for c in USAGE_COUNTERS}
    intervals = captures.select(
        *INDEX_KEY,
        "date_captured",
        (gained["user_seeks"] + gained["user_scans"] + gained["user_lookups"]).alias("_reads"),
        gained["user_updates"].alias("_updates"),
    ).withColumn("_previous", F.lag("_reads").over(order))
    return intervals.groupBy(*INDEX_KEY).agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("date_captured").alias("first_capture"),
        F.max("date_captured").alias("last_capture"),
        F.coalesce(F.sum("_reads"), F.lit(0).cast("long")).alias("reads"),
        F.coalesce(F.sum("_updates"), F.lit(0).cast("long")).alias("updates"),
        F.max_by("_reads", "date_captured").alias("latest_reads"),
        F.max_by("_previous", "date_captured").alias("previous_reads"),
        F.max(F.when(F.col("_reads") > 0, F.col("date_captured"))).alias("last_read"),
    )


def usage_growth(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Growth of each index's usage over all captures, with the index's names where the catalog still has it."""
    growth = _growth(captures)
    names = catalog.select(*INDEX_KEY, "schema_name", "table_name", "index_name")
    totals = [c for c in growth.columns if c not in INDEX_KEY]
    return growth.join(names, INDEX_KEY, "left").select(*INDEX_KEY, "schema_name", "table_name", "index_name", *totals)


def _table_name() -> Column:
    return F.concat(quote_name("schema_name"), F.lit("."), quote_name("table_name"))


def drop_statement() -> Column:
    """Statement that drops the index of this catalog row."""
    return F.concat(F.lit("DROP INDEX "), quote_name("index_name"), F.lit(" ON "), _table_name())


def create_statement() -> Column:
    """Statement that builds the index of this catalog row again.

    Column store indexes take one plain list of columns. Partitioned indexes
    get no ``ON``: they then follow the partitions of their table.
    """
    every_column = F.transform("index_columns", lambda c: F.struct(c["index_column_id"].alias("o"), quote_name(c["column_name"]).alias("t")))
    column_store = F.col("type_desc").contains("COLUMNSTORE")
    return F.concat(
        F.lit("CREATE "),
        F.when(F.col("is_unique"), "UNIQUE ").otherwise(""),
        "type_desc",
        F.lit(" INDEX "),
        quote_name("index_name"),
        F.lit(" ON "),
        _table_name(),
        F.lit(" ("),
        F.coalesce(F.when(column_store, _joined(every_column)).otherwise(key_columns()), F.lit("")),
        F.lit(")"),
        F.when(column_store | included_columns().isNull(), "").otherwise(F.concat(F.lit(" INCLUDE ("), included_columns(), F.lit(")"))),
        F.when(F.col("is_partition_scheme"), "").otherwise(F.concat(F.lit(" ON "), quote_name("data_space_name"))),
    )


def _covered(remaining: DataFrame) -> DataFrame:
    """Optional indexes of ``remaining`` that another one makes superfluous, with the name of one that stays.

    An index covers another if its key begins with the other's key and it
    holds all the other's columns. Of indexes that cover each other, those
    that must stay do, else the one with the least id. Indexes are compared
    within their table, where a host allows at most 999 of them.
    """
    table = INDEX_KEY[:-1]
    own = remaining.select(*table, "index_id", "keys", "columns", "optional").filter("optional")
    other = remaining.select(*table, *[F.col(c).alias(f"by_{c}") for c in ("index_id", "index_name", "keys", "columns", "optional")])
    begins = F.slice("by_keys", 1, F.size("keys")) == F.col("keys")
    holds = F.size(F.array_except("columns", "by_columns")) == 0
    mutual = (F.size("keys") == F.size("by_keys")) & (F.size("columns") == F.size("by_columns"))
    stays_first = ~F.col("by_optional") | (F.col("by_index_id") < F.col("index_id"))
    pairs = own.join(other, table).filter((F.col("index_id") != F.col("by_index_id")) & begins & holds & (~mutual | stays_first))
    # Whatever covers the greatest in this order would itself be greater, so the greatest always stays.
    rank = F.struct(F.size("by_keys"), F.size("by_columns"), ~F.col("by_optional"), -F.col("by_index_id"))
    return pairs.groupBy(*INDEX_KEY).agg(F.max_by("by_index_name", rank).alias("covered_by"))


def index_cleanup_plan(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Indexes to drop, why, and the statements to drop each and to build it again.

    ``unread``: no reads since the server started, nor between any two usage
    captures. ``covered``: another index that stays does the same work.
    """
    read_before = _growth(captures).filter(F.col("reads") > 0).select(*INDEX_KEY, F.lit(True).alias("_read_before"))
    column = lambda c: F.struct(c["key_ordinal"], c["column_id"], F.coalesce(c["is_descending_key"], F.lit(False)).alias("down"))
    keys = F.transform(F.array_sort(F.transform(F.filter("index_columns", _is_key), column)), lambda k: F.struct(k["column_id"], k["down"]))
    indexes = (
        _user_tables(catalog)
        .filter(F.col("index_id") > 1)
        .join(read_before, INDEX_KEY, "left")
        .select(
            *INDEX_KEY,
            "schema_name",
            "table_name",
            "index_name",
            (_is_optional() & F.col("index_name").isNotNull()).alias("optional"),
            (_is_unread() & F.col("_read_before").isNull()).alias("_unread"),
            (F.col("type_desc") == "NONCLUSTERED").alias("_plain"),
            keys.alias("keys"),
            F.array_distinct(F.transform("index_columns", lambda c: c["column_id"])).alias("columns"),
            pages_to_mb(_partition_total("total_pages")).alias("size_mb"),
            drop_statement().alias("drop_statement"),
            create_statement().alias("create_statement"),
        )
    )
    unread = F.col("optional") & F.col("_unread")
    covered = _covered(indexes.filter(F.col("_plain") & ~unread))
    reason = F.when(unread, "unread").when(F.col("_is_covered"), "covered")
    return (
        indexes.join(covered.withColumn("_is_covered", F.lit(True)), INDEX_KEY, "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*INDEX_KEY, "schema_name", "table_name", "index_name", "reason", "covered_by", "size_mb", "drop_statement", "create_statement")
    )
