"""Which indexes the clean-up plan drops, on tables small enough to compare all pairs, and what its statements say."""

from __future__ import annotations

import random
from datetime import datetime

from fleetscope.operators.indexes import index_cleanup_plan
from fleetscope.schemas import INDEX_CATALOG, INDEX_USAGE_HISTORY

AT = datetime(2026, 12, 31)
NAMES = ["id", "odd]name", "day", "note"]


def _index(table, index_id, keys, included=(), unique=False, reads=1, kind="NONCLUSTERED", partitioned=False):
    """Catalog row of an index; ``keys`` are (column id, descending)."""
    columns = [(c, NAMES[c], n + 1, n + 1, down, False) for n, (c, down) in enumerate(keys)]
    columns += [(c, NAMES[c], len(keys) + n + 1, 0, False, True) for n, c in enumerate(included)]
    values = {
        "server_name": "s", "database_id": 5, "schema_id": 1, "schema_name": "dbo", "object_id": table, "table_name": f"t{table}", "object_type": "U",
        "is_ms_shipped": False, "index_id": index_id, "index_name": f"ix{index_id}", "type_desc": kind, "is_unique": unique, "is_primary_key": False,
        "data_space_id": 1, "data_space_name": "PRIMARY", "is_partition_scheme": partitioned, "index_columns": columns[::-1],
        "partitions": [(1, 1, 10, 255)], "usage": (reads, 0, 0, 3, None, None, None, None), "date_captured": AT,
    }
    return tuple(values[f.name] for f in INDEX_CATALOG.fields)


def _plan(spark, rows, captures=()):
    plan = index_cleanup_plan(spark.createDataFrame(rows, INDEX_CATALOG), spark.createDataFrame(list(captures), INDEX_USAGE_HISTORY))
    return {(r.object_id, r.index_id): r for r in plan.collect()}


def _capture(index_id, seeks, day):
    values = {"server_name": "s", "database_id": 5, "object_id": 1, "index_id": index_id, "user_seeks": seeks, "user_scans": 0, "user_lookups": 0,
              "user_updates": 0, "date_captured": datetime(2026, 12, day)}
    return tuple(values[f.name] for f in INDEX_USAGE_HISTORY.fields)


def test_statements_and_reads_before_a_restart(spark):
    up, down = (0, False), (1, True)
    rows = [
        _index(1, 2, [up, down], [2], reads=0),
        _index(1, 3, [down], reads=0, partitioned=True),
        _index(1, 4, [up], [3], reads=0, kind="NONCLUSTERED COLUMNSTORE"),
        _index(1, 5, [(3, False)], reads=0),
    ]
    plan = _plan(spark, rows, [_capture(5, 1, 1), _capture(5, 9, 8), _capture(5, 0, 15), _capture(2, 7, 1), _capture(2, 7, 8)])
    assert {k: r.create_statement for k, r in plan.items()} == {
        (1, 2): "CREATE NONCLUSTERED INDEX [ix2] ON [dbo].[t1] ([id] ASC, [odd]]name] DESC) INCLUDE ([day]) ON [PRIMARY]",
        (1, 3): "CREATE NONCLUSTERED INDEX [ix3] ON [dbo].[t1] ([odd]]name] DESC)",
        (1, 4): "CREATE NONCLUSTERED COLUMNSTORE INDEX [ix4] ON [dbo].[t1] ([id], [note]) ON [PRIMARY]",
    }
    assert plan[1, 2].drop_statement == "DROP INDEX [ix2] ON [dbo].[t1]" and float(plan[1, 2].size_mb) == 1.99


def test_covering_indexes_stay(spark):
    rng, tables, rows = random.Random(3), {}, []
    for table in range(150):
        for index_id in range(2, rng.randint(3, 9)):
            keys = [(c, rng.random() < 0.2) for c in rng.sample(range(4), rng.randint(1, 3))]
            included = [c for c in range(4) if c not in dict(keys) and rng.random() < 0.4]
            unique = rng.random() < 0.2
            tables.setdefault(table, {})[index_id] = (keys, {c for c, _ in keys} | set(included), unique)
            rows.append(_index(table, index_id, keys, included, unique))
    covers = lambda y, x: y[0][: len(x[0])] == x[0] and y[1] >= x[1]
    dropped = {
        (table, i)
        for table, own in tables.items()
        for i, x in own.items()
        if not x[2] and any(j != i and covers(y, x) and (not covers(x, y) or y[2] or j < i) for j, y in own.items())
    }
    plan = _plan(spark, rows)
    assert set(plan) == dropped and len(dropped) > 30
    for (table, i), row in plan.items():
        by = int(row.covered_by[2:])
        assert row.reason == "covered" and (table, by) not in dropped and covers(tables[table][by], tables[table][i])
