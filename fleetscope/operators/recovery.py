"""Can a database be restored, how far, and from which backups.

Log positions (LSNs) say which stretch of a database's log each backup set
holds. They only compare within one database of one server, so everything here
is keyed by server and normalized database name. Backup history is first cut
down to the sets after each database's full backup; only those are ordered.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import name_key
from fleetscope.functions.times import moment
from fleetscope.operators.backups import distinct_backup_sets

DATABASE = ["server_name", "database_key"]
_PLAN_COLUMNS = ["backup_set_id", "type", "backup_finish_date", "first_lsn", "last_lsn"]


def positioned_sets(history: DataFrame, lsns: DataFrame) -> DataFrame:
    """Finished backup sets with their log positions, each once; sets without a known position are left out."""
    finished = distinct_backup_sets(history.filter(F.col("backup_finish_date").isNotNull()))
    return finished.join(distinct_backup_sets(lsns), "backup_set_id").select(
        "server_name",
        name_key("database_name").alias("database_key"),
        "backup_set_id",
        "type",
        F.coalesce("is_copy_only", F.lit(False)).alias("is_copy_only"),
        "backup_finish_date",
        "first_lsn",
        "last_lsn",
        "checkpoint_lsn",
        "differential_base_lsn",
    )


def _log_backups(sets: DataFrame) -> DataFrame:
    """Log backups that belong to the chain (copy-only ones do not move its start)."""
    return sets.filter((F.col("type") == "L") & ~F.col("is_copy_only"))


def backup_chain_status(history: DataFrame, lsns: DataFrame) -> DataFrame:
    """Whether each database's newest full backup is followed by an unbroken run of log backups.

    ``status`` is unbroken, broken, no_log or no_full; ``recoverable_to`` is the
    finish time of the last backup before the first gap in the log.
    """
    sets = positioned_sets(history, lsns).filter(F.col("type").isin("D", "L"))
    newest_full = F.max(
        F.when(
            F.col("type") == "D",
            F.struct("last_lsn", (-F.col("backup_set_id")).alias("id_down"), "backup_set_id", "backup_finish_date"),
        )
    )
    databases = sets.groupBy(*DATABASE).agg(newest_full.alias("full"))
    logs = _log_backups(sets).join(databases, DATABASE)
    logs = logs.filter(F.col("full").isNull() | (F.col("last_lsn") > F.col("full.last_lsn")))

    order = Window.partitionBy(*DATABASE).orderBy("last_lsn", "first_lsn", "backup_set_id")
    held_before = F.coalesce(F.lag("last_lsn").over(order), F.col("full.last_lsn"))
    place = F.struct("last_lsn", "first_lsn", "backup_set_id")
    chains = (
        logs.withColumn("_gap", F.coalesce(F.col("first_lsn") > held_before, F.lit(False)))
        .withColumn("_broken", F.max("_gap").over(order))
        .groupBy(*DATABASE)
        .agg(
            F.count(F.lit(1)).alias("log_backups"),
            F.max_by("backup_finish_date", place).alias("newest_log"),
            F.max("_broken").alias("_broken"),
            F.max_by("backup_finish_date", F.when(~F.col("_broken"), place)).alias("_reached"),
        )
    )
    status = (
        F.when(F.col("full").isNull(), "no_full")
        .when(F.col("log_backups").isNull(), "no_log")
        .when(F.col("_broken"), "broken")
        .otherwise("unbroken")
    )
    reached = F.when(F.col("full").isNotNull(), F.coalesce("_reached", "full.backup_finish_date"))
    return databases.join(chains, DATABASE, "left").select(
        *DATABASE,
        status.alias("status"),
        F.col("full.backup_set_id").alias("full_set_id"),
        F.col("full.backup_finish_date").alias("full_finish"),
        F.coalesce("log_backups", F.lit(0).cast("long")).alias("log_backups"),
        "newest_log",
        reached.alias("recoverable_to"),
    )


def _greatest(condition: Column) -> Column:
    """The set with the greatest last_lsn among those that meet ``condition``; ties to the least first_lsn, then id."""
    down = [(-F.col(c)).alias(f"{c}_down") for c in ("first_lsn", "backup_set_id")]
    rest = [c for c in _PLAN_COLUMNS if c != "last_lsn"]
    return F.max(F.when(condition, F.struct("last_lsn", *down, *rest, "checkpoint_lsn")))


def restore_bases(sets: DataFrame, target: datetime) -> DataFrame:
    """Per database the full backup to restore first (null if there is none) and the differential on top of it, if any."""
    in_time = sets.filter(F.col("backup_finish_date") <= moment(target))
    fulls = in_time.groupBy(*DATABASE).agg(_greatest(F.col("type") == "D").alias("full"))
    fitting = (
        in_time.filter(F.col("type") == "I")
        .join(fulls, DATABASE)
        .filter((F.col("differential_base_lsn") == F.col("full.checkpoint_lsn")) & (F.col("last_lsn") > F.col("full.last_lsn")))
    )
    differentials = fitting.groupBy(*DATABASE).agg(_greatest(F.lit(True)).alias("differential"))
    databases = sets.select(*DATABASE).distinct()
    return databases.join(fulls, DATABASE, "left").join(differentials, DATABASE, "left")


def unrestorable_databases(bases: DataFrame) -> DataFrame:
    """Databases with backups but without a full backup to start from."""
    return bases.filter(F.col("full").isNull()).select(*DATABASE)


def restore_plan(sets: DataFrame, bases: DataFrame, target: datetime) -> DataFrame:
    """Backups to restore, in order, to bring each database to its state at ``target``.

    The full backup comes first, then the newest differential that builds on it,
    then log backups as long as each starts at or before the end of the one
    before. The first log that finished after ``target`` is restored up to
    ``stop_at`` and ends the plan.
    """
    known = bases.filter(F.col("full").isNotNull())
    based = known.select(*DATABASE, F.explode(F.array_compact(F.array("full", "differential"))).alias("b"))
    based = based.select(*DATABASE, *[F.col(f"b.{c}").alias(c) for c in _PLAN_COLUMNS])

    starts = known.select(*DATABASE, F.coalesce("differential.last_lsn", "full.last_lsn").alias("_from"))
    logs = _log_backups(sets).join(starts, DATABASE).filter(F.col("last_lsn") > F.col("_from"))
    order = Window.partitionBy(*DATABASE).orderBy("last_lsn", "first_lsn", "backup_set_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    late = F.col("backup_finish_date") > moment(target)
    before = F.lag("last_lsn").over(order)
    chained = (
        logs.withColumn("_before", before)
        .filter(F.col("_before").isNull() | (F.col("_before") < F.col("last_lsn")))
        .withColumn("_gap", F.max(F.col("first_lsn") > F.coalesce("_before", "_from")).over(order))
        .withColumn("_past", F.coalesce(F.max(late).over(earlier), F.lit(False)))
        .filter(~F.col("_gap") & ~F.col("_past"))
        .select(*DATABASE, *_PLAN_COLUMNS)
    )
    steps = Window.partitionBy(*DATABASE).orderBy("last_lsn")
    return based.unionByName(chained).select(
        *DATABASE,
        F.row_number().over(steps).alias("step"),
        "backup_set_id",
        "type",
        "backup_finish_date",
        F.when(late, moment(target)).alias("stop_at"),
    )


def _span_starts(sets: DataFrame, keys: list[str], at: str) -> DataFrame:
    """Which set is the best one from when on: one row per ``keys`` and time at which a set arrives, with the ``until`` of that row.

    The best of the sets that arrived so far has the greatest last_lsn; ties go
    to the least first_lsn, then id.
    """
    by_time = Window.partitionBy(*keys).orderBy(at)
    down = [(-F.col(c)).alias(f"{c}_down") for c in ("first_lsn", "backup_set_id")]
    best = F.max(F.struct("last_lsn", *down, "backup_set_id", "checkpoint_lsn"))
    arrivals = sets.groupBy(*keys, at).agg(best.alias("_arrived"))
    return arrivals.withColumn("best", F.max("_arrived").over(by_time)).withColumn("until", F.lead(at).over(by_time)).drop("_arrived")


def restore_spans(sets: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """From which backups a restore starts, for every moment from ``since`` to ``until``, both included.

    One row per database and stretch of time in which neither the full backup
    nor the differential on top of it changes: ``full_id``, ``top_id`` (the
    differential, or the full backup again), ``from_lsn`` (where the logs take
    over) and ``last_target``, the stretch's last moment.
    """
    start, end = moment(since), moment(until)
    instant = F.expr("INTERVAL '0.000001' SECOND")
    in_time = sets.filter(F.col("backup_finish_date") <= end)

    spans = _span_starts(in_time.filter(F.col("type") == "D"), DATABASE, "backup_finish_date")
    fulls = spans.groupBy(*DATABASE, F.col("best.backup_set_id").alias("full_id")).agg(
        F.min("backup_finish_date").alias("_from"),
        F.max(F.coalesce(F.col("until") - instant, end)).alias("_last"),
        F.first("best").alias("_full"),
    )
    fulls = fulls.filter(F.col("_last") >= start).withColumn("_from", F.greatest("_from", start))

    # The full backup itself stands for "no differential yet": every fitting differential has a greater last_lsn.
    itself = fulls.select(
        *DATABASE, "full_id", "_last", F.col("_from").alias("_at"), F.col("full_id").alias("backup_set_id"),
        F.col("_full.last_lsn").alias("last_lsn"), (-F.col("_full.first_lsn_down")).alias("first_lsn"), F.col("_full.checkpoint_lsn").alias("checkpoint_lsn"),
    )
    fitting = (
        in_time.filter(F.col("type") == "I")
        .select(*DATABASE, "backup_set_id", "backup_finish_date", "first_lsn", "last_lsn", F.col("differential_base_lsn").alias("checkpoint_lsn"))
        .join(fulls.withColumn("checkpoint_lsn", F.col("_full.checkpoint_lsn")), [*DATABASE, "checkpoint_lsn"])
        .filter((F.col("last_lsn") > F.col("_full.last_lsn")) & (F.col("backup_finish_date") <= F.col("_last")))
        .withColumn("_at", F.greatest("_from", "backup_finish_date"))
    )
    tops = _span_starts(itself.unionByName(fitting.select(itself.columns)), [*DATABASE, "full_id", "_last"], "_at")
    return tops.select(
        *DATABASE,
        "full_id",
        F.col("best.backup_set_id").alias("top_id"),
        F.col("best.last_lsn").alias("from_lsn"),
        F.coalesce(F.col("until") - instant, "_last").alias("last_target"),
    )


def needed_logs(sets: DataFrame, spans: DataFrame) -> DataFrame:
    """Ids of the log backups that a restore to some moment of ``spans`` takes.

    Within a stretch a later target takes all logs that an earlier one takes,
    so only its last moment is looked at. A log can follow only if the log
    before it finished by then, which leaves few pairs of stretch and log.
    """
    order = Window.partitionBy(*DATABASE).orderBy("last_lsn")
    logs = (
        _log_backups(sets)
        .groupBy(*DATABASE, "last_lsn")
        .agg(F.min(F.struct("first_lsn", "backup_set_id", "backup_finish_date")).alias("l"))
        .select(*DATABASE, "last_lsn", "l.*")
        .withColumn("_before", F.lag("last_lsn").over(order))
        .withColumn("_before_finish", F.lag("backup_finish_date").over(order))
    )
    starts = spans.groupBy(*DATABASE, "from_lsn").agg(F.max("last_target").alias("last_target"))
    first = F.col("_before").isNull() | (F.col("_before") <= F.col("from_lsn"))
    # Each log that may follow is counted; a chain holds as long as none was left out and none starts too late.
    place = Window.partitionBy(*DATABASE).orderBy("last_lsn")
    pairs = (
        logs.withColumn("_place", F.row_number().over(place))
        .join(starts, DATABASE)
        .filter((F.col("last_lsn") > F.col("from_lsn")) & (first | (F.col("_before_finish") <= F.col("last_target"))))
        .withColumn("_gap", F.col("first_lsn") > F.when(first, F.col("from_lsn")).otherwise(F.col("_before")))
    )
    chain = Window.partitionBy(*DATABASE, "from_lsn").orderBy("last_lsn")
    unbroken = ~F.max("_gap").over(chain) & (F.col("_place") - F.min("_place").over(chain) + 1 == F.row_number().over(chain))
    return pairs.select("backup_set_id", unbroken.alias("_needed")).filter("_needed").select("backup_set_id").distinct()


def backup_retention_plan(history: DataFrame, lsns: DataFrame, sets: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Which backup sets are needed to restore to any moment of the last ``days`` days, and which can be deleted.

    ``sets`` are the positioned sets of the same history. Sets that no restore
    can use (unfinished, or without a log position) are listed, but never
    called deletable; neither is anything of a database whose oldest usable
    full backup is younger than the period.
    """
    cutoff = as_of - timedelta(days=days)
    spans = restore_spans(sets, cutoff, as_of)
    own_fulls = sets.filter((F.col("type") == "D") & ~F.col("is_copy_only") & (F.col("backup_finish_date") <= moment(as_of)))
    newest = own_fulls.groupBy(*DATABASE).agg(_greatest(F.lit(True)).alias("full")).select(F.col("full.backup_set_id"))
    based = spans.select(F.explode(F.array("full_id", "top_id")).alias("backup_set_id"))
    needed = based.unionByName(newest).unionByName(needed_logs(sets, spans)).distinct()

    usable = distinct_backup_sets(lsns).select("backup_set_id", F.lit(True).alias("_positioned"))
    old_full = (F.col("type") == "D") & (F.col("backup_finish_date") <= moment(cutoff))
    covered = sets.filter(old_full).select(*DATABASE).distinct().withColumn("_covered", F.lit(True))
    listed = distinct_backup_sets(history.filter(F.col("type").isin("D", "I", "L"))).withColumn("database_key", name_key("database_name"))
    flagged = (
        listed.join(usable, "backup_set_id", "left")
        .join(needed.withColumn("_needed", F.lit(True)), "backup_set_id", "left")
        .join(covered, DATABASE, "left")
    )
    is_needed = F.col("_needed").isNotNull()
    expired = F.coalesce(F.col("backup_finish_date") < moment(cutoff), F.lit(False))
    return flagged.select(
        "backup_set_id",
        *DATABASE,
        "type",
        "backup_finish_date",
        "backup_size",
        is_needed.alias("needed"),
        (~is_needed & expired & F.col("_positioned").isNotNull() & F.col("_covered").isNotNull()).alias("deletable"),
    )
