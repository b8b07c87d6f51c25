"""The backup clean-up plan against restores replayed one by one, for every moment at which one could differ."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from fleetscope.plans import recovery
from fleetscope.schemas import BACKUP_HISTORY, BACKUP_LSNS

AS_OF = datetime(2027, 1, 1)
TICK = timedelta(microseconds=1)


def _restore(sets, target):
    """Ids of the backups that a restore of one database to ``target`` takes, step by step."""
    best = lambda found: min(found, key=lambda s: (-s["last"], s["first"], s["id"]), default=None)
    in_time = [s for s in sets if s["finish"] <= target]
    full = best([s for s in in_time if s["type"] == "D"])
    if full is None:
        return []
    top = best([s for s in in_time if s["type"] == "I" and s["base"] == full["checkpoint"] and s["last"] > full["last"]])
    steps = [full, top] if top else [full]
    logs = sorted((s for s in sets if s["type"] == "L" and not s["copy"]), key=lambda s: (s["last"], s["first"], s["id"]))
    for log in logs:
        if log["last"] <= steps[-1]["last"]:
            continue
        if log["first"] > steps[-1]["last"]:
            break
        steps.append(log)
        if log["finish"] > target:
            break
    return [s["id"] for s in steps]


def _expected(databases, days):
    """(needed, deletable) of every usable set."""
    cutoff, result = AS_OF - timedelta(days=days), {}
    for sets in databases.values():
        moments = {cutoff, AS_OF} | {t for s in sets for t in (s["finish"], s["finish"] - TICK) if cutoff <= t <= AS_OF}
        needed = {i for t in moments for i in _restore(sets, t)}
        own = [s for s in sets if s["type"] == "D" and not s["copy"] and s["finish"] <= AS_OF]
        needed |= {s["id"] for s in sorted(own, key=lambda s: (-s["last"], s["first"], s["id"]))[:1]}
        covered = any(s["type"] == "D" and s["finish"] <= cutoff for s in sets)
        for s in sets:
            result[s["id"]] = (s["id"] in needed, covered and s["id"] not in needed and s["finish"] < cutoff)
    return result


def _read(spark, root):
    """Usable sets of the tables in ``root``, per database."""
    history = {r.backup_set_id: r for r in spark.read.parquet(f"{root}/backup_history.parquet").collect()}
    databases = {}
    for p in {r.backup_set_id: r for r in spark.read.parquet(f"{root}/backup_lsns.parquet").collect()}.values():
        h = history.get(p.backup_set_id)
        if h is not None and h.backup_finish_date is not None:
            databases.setdefault((h.server_name, h.database_name.lower().rstrip(" ")), []).append(
                {"id": p.backup_set_id, "type": h.type, "finish": h.backup_finish_date, "copy": bool(h.is_copy_only), "first": p.first_lsn,
                 "last": p.last_lsn, "checkpoint": p.checkpoint_lsn, "base": p.differential_base_lsn}
            )
    return databases


def _check(spark, root, tmp_path, days):
    expected = _expected(_read(spark, root), days)
    rows = recovery.backup_retention_plan(spark, root, AS_OF, days, str(tmp_path / "job")).collect()
    assert len({r.backup_set_id for r in rows}) == len(rows)
    assert {r.backup_set_id: (r.needed, r.deletable) for r in rows if r.needed or r.deletable or r.backup_set_id in expected} == {
        i: flags for i, flags in expected.items() if i in {r.backup_set_id for r in rows}
    }
    return rows


def test_exported_tables(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        rows = _check(spark, os.path.join(data_root, folder), tmp_path / folder, 10)
        assert any(r.deletable for r in rows) and any(r.needed for r in rows)
        assert {r.type for r in rows} <= {"D", "I", "L"}


def test_random_histories(spark, tmp_path):
    """Overlapping, missing and late backups, log gaps, ties and copy-only sets, in 150 databases."""
    rng, history, lsns = random.Random(5), [], []
    for database in range(150):
        checkpoints = [1]
        for place in range(rng.randint(1, 28)):
            number, kind = 1000 * database + place, rng.choice("DIILLLLLL")
            first = max(1, place * 3 + rng.choice([-3, -1, 0, 0, 0, 1]))
            last = first + rng.choice([0, 3, 3, 3, 4, 7])
            finish = AS_OF - timedelta(hours=100 - 4 * place + rng.choice([0, 0, 0, 4, 9, -6]))
            if kind == "D":
                checkpoints.append(first)
            base = rng.choice(checkpoints[-2:]) if kind == "I" else None
            history.append((number, f"s{database % 7}", f"Db{database} ", kind, finish, None if rng.random() < 0.03 else finish, 5, rng.random() < 0.1))
            if rng.random() > 0.03:
                lsns.append((number, first, last, first, base))
    spark.createDataFrame(history + history[:50], BACKUP_HISTORY).write.parquet(str(tmp_path / "backup_history.parquet"))
    spark.createDataFrame(lsns + lsns[:50], BACKUP_LSNS).write.parquet(str(tmp_path / "backup_lsns.parquet"))
    rows = _check(spark, str(tmp_path), tmp_path, 2)
    assert len(rows) == len(history) and sum(r.deletable for r in rows) > 100
