"""Jobs that follow something over time: findings, restores and the security timeline."""

from __future__ import annotations

from datetime import datetime

from fleetscope.operators import recovery
from fleetscope.plans import  timeline
from fleetscope.plans.recovery import restore_plan
from fleetscope.schemas import BACKUP_HISTORY, BACKUP_LSNS

REVIEWS = [datetime(2026, 12, 18), datetime(2026, 12, 25), datetime(2027, 1, 1)]


def _sets(spark, rows):
    """Backup sets of one database: id, type, finish hour, first_lsn, last_lsn, differential base."""
    history = [(i, "s", "Db ", kind, None, datetime(2026, 12, 1, hour), 1, False) for i, kind, hour, *_ in rows]
    lsns = [(i, first, last, first, base) for i, _, _, first, last, base in rows]
    return spark.createDataFrame(history, BACKUP_HISTORY), spark.createDataFrame(lsns, BACKUP_LSNS)


def test_plan_stops_at_target_and_at_a_gap(spark):
    rows = [(1, "D", 1, 10, 20, None), (2, "I", 3, 30, 40, 10), (3, "L", 2, 5, 30, None), (4, "L", 4, 30, 50, None)]
    rows += [(5, "L", 5, 50, 60, None), (6, "L", 6, 60, 70, None), (7, "L", 8, 75, 80, None)]
    sets = recovery.positioned_sets(*_sets(spark, rows))

    def plan(hour, minute=0):
        target = datetime(2026, 12, 1, hour, minute)
        steps = recovery.restore_plan(sets, recovery.restore_bases(sets, target), target).orderBy("step").collect()
        return [r.backup_set_id for r in steps], [r.stop_at for r in steps if r.stop_at]

    assert plan(4, 30) == ([1, 2, 4, 5], [datetime(2026, 12, 1, 4, 30)])
    assert plan(2) == ([1, 3, 4], [datetime(2026, 12, 1, 2)])
    assert plan(9) == ([1, 2, 4, 5, 6], [])
    assert plan(0) == ([], [])


def test_databases_without_full_backup_are_listed(spark, sf0001, tmp_path):
    plan = restore_plan(spark, sf0001, folder=str(tmp_path))
    left = spark.read.parquet(str(tmp_path / "unrestorable"))
    sets = spark.read.parquet(str(tmp_path / "sets"))
    keys = recovery.DATABASE
    assert plan.select(*keys).distinct().count() + left.count() == sets.select(*keys).distinct().count()
    assert left.join(plan, keys).count() == 0


def test_actor_of_a_failed_login_is_the_first_quoted_name(spark):
    # Log lines made up for this test.
    lines = ["Login failed for user 'a b'. Reason: 'x'", "'q' LOGIN FAILED FOR USER ''.", "Login failed for user 'open"]
    logins = spark.createDataFrame(
        [("s", datetime(2026, 1, 1), "ERRORLOG", n, t) for n, t in enumerate(lines)],
        "server_name string, log_date timestamp_ntz, log_file string, line_no int, log_text string",
    )
    none = "server_name string, {} timestamp_ntz, {} string, {} string, {} string, {} string"
    ddl = spark.createDataFrame([], none.format("post_time", "event_id", "login_name", "event_type", "tsql_command"))
    audited = spark.createDataFrame([], none.format("event_time", "event_id", "principal_name", "action_group", "statement"))
    members = spark.createDataFrame([], "server_name string, date_captured timestamp_ntz, login_key string, change string")
    rows = timeline.timeline(ddl, audited, logins, members).orderBy("source_id").collect()
    assert [(r.source_id, r.actor) for r in rows] == [("ERRORLOG:0", "a b"), ("ERRORLOG:1", ""), ("ERRORLOG:2", None)]
