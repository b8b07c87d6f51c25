"""Tables written day by day: replayed appends, compaction, late rows, stops and removal."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetscope.plans.upkeep import table_upkeep
from fleetscope.sinks import DayTable, days

AS_OF = dt.datetime(2027, 1, 1)
DAYS = [dt.date(2026, 12, 1), dt.date(2026, 12, 28), dt.date(2026, 12, 29)]


@pytest.fixture()
def table(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, note string, day date").schema
    return DayTable(spark, str(tmp_path / "table"), schema, "day", ["id"])


def _append(table, batch, ids, writer="stream"):
    rows = [(i, f"row {i}", DAYS[i % 3]) for i in ids]
    table.append(table.spark.createDataFrame(rows, table.schema).repartition(3), writer, batch)


def _ids(table):
    return sorted(r.id for r in table.rows().collect())


def test_appends_count_once_and_closed_days_are_compacted(table):
    assert table.rows().collect() == [] and table.compact(AS_OF) is None
    for batch in range(4):
        _append(table, batch, range(9))
    _append(table, 3, range(100))  # a replay
    _append(table, 0, [30, 31, 32], "another")
    assert _ids(table) == sorted([*range(9)] * 4 + [30, 31, 32])
    report = {r.event_day: tuple(r)[2:] for r in table_upkeep({"t": table}, AS_OF).collect()}
    assert report[DAYS[0]] == (True, 13, 4, 1) and report[DAYS[1]] == (True, 13, 4, 1)
    assert report[DAYS[2]][:3] == (False, 13, 13)
    files = set(table.rows().inputFiles())
    table.compact(AS_OF)
    assert set(table.rows().inputFiles()) == files


def test_late_rows_of_a_closed_day_are_merged_by_the_next_run(table):
    _append(table, 0, [0, 3])
    table.compact(AS_OF)
    _append(table, 1, [0, 6])
    assert _ids(table) == [0, 0, 3, 6]
    table.compact(AS_OF)
    assert _ids(table) == [0, 3, 6] and table.contents().first().n_files == 1
    _append(table, 1, [9])  # a replay after the merge
    assert _ids(table) == [0, 3, 6]


@pytest.mark.parametrize("stopped_write", [1, 2])
def test_a_stop_half_way_loses_and_repeats_nothing(table, monkeypatch, stopped_write):
    for batch in range(2):
        _append(table, batch, [0, 3])
    write, calls = days.overwrite_table, []

    def failing(*args):
        calls.append(args)
        if len(calls) == stopped_write:
            raise RuntimeError("stopped")
        write(*args)

    monkeypatch.setattr(days, "overwrite_table", failing)
    with pytest.raises(RuntimeError):
        table.compact(AS_OF)
    monkeypatch.undo()
    assert _ids(table) == [0, 0, 3, 3]
    table.compact(AS_OF)
    assert _ids(table) == [0, 3]


def test_an_append_that_did_not_finish_is_not_read(table):
    _append(table, 0, [0])
    _append(table, 1, [3])
    os.remove(f"{table.path}/data/writer=stream/batch=1/_SUCCESS")
    assert _ids(table) == [0]
    _append(table, 1, [3, 6])
    assert _ids(table) == [0, 3, 6]


def test_only_own_folders_are_removed(spark, table):
    _append(table, 0, [0, 2])
    again = DayTable(spark, table.path, table.schema, table.day, table.keys)
    _append(again, 1, [3])
    again.compact(AS_OF)
    other = f"{table.path}/data/writer=stream/batch=0/day=2026-12-01"
    assert again.remove_replaced() == [other] and os.path.exists(other)
    assert not os.path.exists(f"{table.path}/data/writer=stream/batch=1/day=2026-12-01")
    assert _ids(table) == [0, 2, 3]


def test_a_large_day_keeps_several_files(spark, table, monkeypatch):
    monkeypatch.setattr(days, "FILE_BYTES", 2000)
    for batch in range(3):
        _append(table, batch, range(0, 900, 3))
    size = table.contents().first().n_bytes
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table.compact(AS_OF)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert 1 < table.contents().first().n_files <= -(-size // 2000) and _ids(table) == list(range(0, 900, 3))


def test_upkeep_lists_the_files_once_before_and_once_after(table, monkeypatch):
    for batch in range(3):
        _append(table, batch, range(9))
    stored, calls = DayTable._stored, []
    monkeypatch.setattr(DayTable, "_stored", lambda self: calls.append(self) or stored(self))
    assert table_upkeep({"t": table}, AS_OF).count() == 3 and len(calls) == 2
    assert table.remove_replaced() == [] and len(calls) == 2
    monkeypatch.undo()
    assert _ids(table) == sorted([*range(9)] + [2, 5, 8] * 2)


def test_rows_without_a_day_or_an_id_are_kept(spark, table):
    rows = [(1, "a", None), (1, "a", None), (None, "b", DAYS[0]), (None, "b", DAYS[0]), (2, None, DAYS[0])]
    for batch in range(2):
        table.append(spark.createDataFrame(rows, table.schema), "stream", batch)
    report = table_upkeep({"t": table}, AS_OF).collect()
    assert [(r.event_day, r.rows_before, r.rows_after) for r in report] == [(DAYS[0], 6, 2)]
    assert table.remove_replaced() == []
    found = sorted(map(tuple, table.rows().collect()), key=str)
    assert found == sorted([(1, "a", None)] * 4 + [(None, "b", DAYS[0]), (2, None, DAYS[0])], key=str)


def test_removal_leaves_unfinished_appends_and_takes_stopped_rewrites(table, monkeypatch):
    _append(table, 0, [0, 3])
    _append(table, 1, [6])
    os.remove(f"{table.path}/data/writer=stream/batch=1/_SUCCESS")
    write, calls = days.overwrite_table, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(*args)

    monkeypatch.setattr(days, "overwrite_table", failing)
    with pytest.raises(RuntimeError):
        table.compact(AS_OF)
    monkeypatch.undo()
    assert table.remove_replaced() == [] and _ids(table) == [0, 3]
    assert not os.path.exists(f"{table.path}/data/writer=upkeep/batch=1/day=2026-12-01")
    assert os.path.exists(f"{table.path}/data/writer=stream/batch=1/day=2026-12-01")
