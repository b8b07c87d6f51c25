"""Approximate and learned results checked against exact brute-force values."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import audit, storage, telemetry
from fleetscope.sources import read_table
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_principals_within_tolerance(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {(r.server_name, r.event_day): r for r in audit.audit_distinct_principals_approx(read_table(spark, root, "audit_events")).collect()}
    exact = duck(root).execute(
        """SELECT server_name, CAST(event_time AS DATE), count(DISTINCT principal_name), count(DISTINCT event_id)
           FROM audit_events WHERE event_time IS NOT NULL AND principal_name IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for server, day, principals, events in exact:
        row = got[(server, day)]
        assert row.events == events
        if principals < 20:
            assert abs(row.principals_estimate - principals) <= 1
        else:
            assert abs(row.principals_estimate - principals) <= 0.05 * principals


def _peak_memory(plan) -> int:
    """Most bytes that one operator of an executed plan reports to have held."""
    inner = {"AdaptiveSparkPlan": "executedPlan", "ResultQueryStage": "plan", "ShuffleQueryStage": "plan"}.get(plan.nodeName())
    if inner:
        return _peak_memory(getattr(plan, inner)())
    held = plan.metrics().get("peakMemory")
    below = [_peak_memory(plan.children().apply(i)) for i in range(plan.children().size())]
    return max([held.get().value() if held.isDefined() else 0, *below])


def test_distinct_principals_hold_no_more_memory_for_more_server_days(spark):
    def peak(servers: int, days: int) -> int:
        events = spark.range(20_000).repartition(4).select(
            F.col("id").alias("event_id"),
            F.concat(F.lit("db"), F.col("id") % servers).alias("server_name"),
            F.expr(f"timestamp'2026-01-01 00:00:00' + make_dt_interval(cast(id div {servers} % {days} as int))").alias("event_time"),
            F.concat(F.lit("login"), F.col("id") % 7).alias("principal_name"),
        )
        found = audit.audit_distinct_principals_approx(events)
        assert len(found.collect()) == servers * days
        return _peak_memory(found._jdf.queryExecution().executedPlan())

    few = peak(2, 5)
    assert 0 < peak(1_000, 20) < 2 * few


def test_distinct_principals_count_an_empty_name(spark):
    rows = [(1, "db1", ""), (2, "db1", "sa"), (3, "db1", "sa"), (4, "db2", ""), (4, "db2", ""), (5, "db3", None)]
    events = spark.createDataFrame(rows, "event_id long, server_name string, principal_name string").withColumn(
        "event_time", F.lit("2026-01-01 12:00:00").cast("timestamp")
    )
    found = audit.audit_distinct_principals_approx(events).collect()
    assert {(r.server_name, r.principals_estimate, r.events) for r in found} == {("db1", 2, 3), ("db2", 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_top_principals_within_tolerance(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = audit.audit_top_principals(read_table(spark, root, "audit_events")).collect()
    counts = duck(root).execute(
        """SELECT server_name, principal_name, count(DISTINCT event_id) FROM audit_events
           WHERE principal_name IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    per_server: dict[str, dict[str, int]] = {}
    for s, p, c in counts:
        per_server.setdefault(s, {})[p] = c
    for s, exact in per_server.items():
        rows = [r for r in got if r.server_name == s]
        n = sum(exact.values())
        ranked = sorted(exact.values(), reverse=True)
        tenth = ranked[min(9, len(ranked) - 1)]
        assert len(rows) == min(10, len(exact))
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        listed = {r.principal_name for r in rows}
        for r in rows:
            assert abs(r.estimated_events - exact[r.principal_name]) <= 0.005 * n
            assert exact[r.principal_name] >= tenth - 0.01 * n
        for p, c in exact.items():
            if c > tenth + 0.01 * n:
                assert p in listed


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_latency_percentiles_are_actual_values_near_exact_rank(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    deltas = storage.file_io_deltas(read_table(spark, root, "file_snapshots"))
    values: dict[str, list[float]] = {}
    for r in deltas.filter(F.col("avg_read_ms").isNotNull()).select("server_name", "avg_read_ms").collect():
        values.setdefault(r.server_name, []).append(r.avg_read_ms)
    got = {r.server_name: r for r in storage.io_latency_percentiles(deltas).collect()}
    assert set(got) == set(values)
    for server, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[server]
        assert row.intervals == n and row.max_read_ms == vals[-1]
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50_read_ms), (0.95, row.p95_read_ms)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "percentile must be one of the values"
            assert min(abs(r - exact_rank) for r in ranks) <= slack


def test_forecast_on_held_out_hours(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    timeline = telemetry.cpu_memory_timeline(read_table(spark, root, "ring_buffer_records")).filter(
        F.col("total_cpu").isNotNull()
    )
    hourly = (
        timeline.groupBy("server_name", F.date_trunc("hour", "event_time").alias("hour_ts"))
        .agg(F.avg("total_cpu").alias("cpu"))
        .toPandas()
    )
    last = hourly.groupby("server_name").hour_ts.transform("max")
    held = hourly[hourly.hour_ts > last - pd.Timedelta(hours=2)]
    cutoff = timeline.join(
        spark.createDataFrame(held.groupby("server_name").hour_ts.min().reset_index()), "server_name"
    ).filter(F.col("event_time") < F.col("hour_ts")).drop("hour_ts")
    forecast = telemetry.cpu_load_forecast(cutoff).toPandas()
    assert (forecast.groupby("server_name").size() == 24).all()
    assert ((forecast.lower_total_cpu <= forecast.predicted_total_cpu) & (forecast.predicted_total_cpu <= forecast.upper_total_cpu)).all()
    assert forecast.predicted_total_cpu.between(0, 100).all()
    forecast["hod"] = forecast.forecast_hour.dt.hour
    held = held.assign(hod=held.hour_ts.dt.hour)
    joined = held.merge(forecast, on=["server_name", "hod"])
    assert len(joined) == len(held)
    train_mean = cutoff.groupBy("server_name").agg(F.avg("total_cpu").alias("flat")).toPandas()
    joined = joined.merge(train_mean, on="server_name")
    model_error = (joined.cpu - joined.predicted_total_cpu).abs().mean()
    flat_error = (joined.cpu - joined.flat).abs().mean()
    assert model_error <= flat_error * 1.10
    coverage = ((joined.cpu >= joined.lower_total_cpu) & (joined.cpu <= joined.upper_total_cpu)).mean()
    assert coverage >= 0.8
