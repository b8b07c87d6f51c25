"""Brute-force reading of the XML payloads with Python's ElementTree, row by row."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pandas as pd


def _cut(text: str, closing: str) -> str:
    i = text.find(closing)
    return text if i < 0 else text[: i + len(closing)]


def _root(text: str, closing: str):
    try:
        return ET.fromstring(_cut(text, closing))
    except ET.ParseError:
        return None


def _int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def timeline(path: str) -> list[tuple]:
    df = pd.read_parquet(path)
    out = []
    for r in df.itertuples(index=False):
        if r.ring_buffer_type != "RING_BUFFER_SCHEDULER_MONITOR" or "<SystemHealth>" not in r.record:
            continue
        root = _root(r.record, "</Record>")
        vals = {}
        for name in ("ProcessUtilization", "SystemIdle", "MemoryUtilization"):
            node = None if root is None else root.find(f"SchedulerMonitorEvent/SystemHealth/{name}")
            vals[name] = None if node is None else _int(node.text or "")
        idle = vals["SystemIdle"]
        event_time = r.date_captured.to_pydatetime() + dt.timedelta(milliseconds=int(r.timestamp - r.ms_ticks))
        out.append(
            (
                r.server_name,
                r.date_captured.to_pydatetime(),
                int(r.timestamp),
                event_time,
                vals["ProcessUtilization"],
                None if idle is None else 100 - idle,
                vals["MemoryUtilization"],
            )
        )
    return out


def security_log(path: str) -> list[tuple]:
    df = pd.read_parquet(path)
    df = df[df.event_group.isin(["DDL_SERVER_SECURITY_EVENTS", "DDL_DATABASE_SECURITY_EVENTS"])]
    df = df.drop_duplicates("event_id")
    out = []
    for r in df.itertuples(index=False):
        root = _root(r.event_xml, "</EVENT_INSTANCE>")
        fields = []
        for tag, size in (("EventType", 256), ("SchemaName", 128), ("ObjectName", 128), ("ObjectType", 120), ("DatabaseName", 128)):
            node = None if root is None else root.find(tag)
            fields.append(None if node is None else (node.text or "")[:size])
        cmd = None if root is None else root.find("TSQLCommand")
        command = None if cmd is None else "".join(cmd.itertext())[:5000]
        login = None if pd.isna(r.original_login) else r.original_login
        out.append((int(r.event_id), r.server_name, r.post_time.to_pydatetime(), login, *fields, command))
    return out
