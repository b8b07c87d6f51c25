"""Tables that streams and scheduled jobs append to day by day, with upkeep that readers never notice.

Every append writes one folder, ``data/writer=<id>/batch=<n>``, with a
sub-folder per day. Rewritten days are written the same way by the writer
``upkeep``. A version of the table is a small list that says, per rewritten
day, which rewrite holds it and which appends went into it; later appends to
that day still count. So a version names what changed instead of copying the
table, and readers switch between versions when the list is in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.sinks.tables import current_version, next_version, overwrite_table

UPKEEP = "upkeep"
FILE_BYTES = 100 * 1_000_000
VERSION_SCHEMA = "day date, version int, merged map<string,long>"


@dataclass(frozen=True)
class _Day:
    """Which rewrite holds a day, and each writer's last batch that it includes."""

    version: int
    merged: dict[str, int]


@dataclass(frozen=True)
class Snapshot:
    """What readers see at one moment: the rows, and per day their number, the bytes of their files and what is new.

    ``appended`` has each writer's last batch that is not yet part of a
    rewrite. Rows without a day are in ``rows`` only.
    """

    rows: DataFrame
    n_rows: dict[date, int]
    n_bytes: dict[date, int]
    appended: dict[date, dict[str, int]]


@dataclass
class DayTable:
    """A table at ``path`` whose rows belong to days, given by the date column ``day`` of ``schema``.

    ``keys`` identify a record; rows with equal keys are copies. One upkeep or
    ``rewrite`` runs at a time; appends and reads may go on meanwhile.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str
    keys: list[str]
    _made: set[str] = field(default_factory=set)

    def _folder(self, writer: str, batch: int) -> str:
        return f"{self.path}/data/writer={writer}/batch={batch}"

    def _found(self, pattern: str) -> list[list[str]]:
        """Writer, ``batch=<n>`` and what follows of every path of the data that matches."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/{pattern}")
        statuses = found.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(found) or []
        return [s.getPath().toString().split("/data/writer=")[-1].split("/") for s in statuses]

    def _glob(self, pattern: str) -> list[str]:
        """``<writer>/<batch>`` of every folder of appends that matches."""
        return [f"{p[0]}/{p[1].removeprefix('batch=')}" for p in self._found(pattern)]

    def _days(self) -> dict[date, _Day]:
        """The current version: one entry for each day that was ever rewritten."""
        version = current_version(self.spark, f"{self.path}/versions")
        if not version:
            return {}
        return {r.day: _Day(r.version, r.merged) for r in self.spark.read.schema(VERSION_SCHEMA).parquet(version).collect()}

    def _stored(self) -> DataFrame:
        """All completely written rows, also replaced ones, with their ``writer`` and ``batch``."""
        written = self._glob("writer=*/batch=*")
        layout = StructType([*self.schema.fields]).add("writer", "string").add("batch", "long")
        if not written:
            return self.spark.createDataFrame([], layout)
        unfinished = sorted(set(written) - set(self._glob("writer=*/batch=*/_SUCCESS")))
        stored = self.spark.read.schema(layout).parquet(f"{self.path}/data")
        return stored.where(~F.concat_ws("/", "writer", "batch").isin(unfinished)) if unfinished else stored

    def _current(self, days: dict[date, _Day]) -> Column:
        """Whether a stored row counts; decided by partition values alone, so other files are not read."""
        if not days:
            return F.col("writer") != UPKEEP
        held = F.create_map(*[F.lit(x) for d, own in days.items() for x in (d.isoformat(), own.version)])
        merged = F.create_map(
            *[F.lit(x) for d, own in days.items() for w, last in {**own.merged, UPKEEP: -1}.items() for x in (f"{d}/{w}", last)]
        )
        last = merged[F.concat_ws("/", F.col(self.day).cast("string"), "writer")]
        rewritten = F.coalesce(F.col("batch") == held[F.col(self.day).cast("string")], F.lit(False))
        return F.when(F.col("writer") == UPKEEP, rewritten).otherwise(F.col("batch") > F.coalesce(last, F.lit(-1)))

    def rows(self) -> DataFrame:
        """The table's rows; a filter on the day column reads only those days."""
        return self._stored().where(self._current(self._days())).select(*self.schema.names)

    def _files(self, seen: DataFrame) -> DataFrame:
        """``day``, ``writer``, ``batch``, ``n_rows`` and ``n_bytes`` of each file that these stored rows come from."""
        size = F.col("_metadata.file_size").alias("n_bytes")
        files = seen.groupBy(F.col(self.day).alias("day"), "writer", "batch", F.col("_metadata.file_path"), size)
        return files.agg(F.count(F.lit(1)).alias("n_rows"))

    def contents(self) -> DataFrame:
        """``day``, ``n_rows``, ``n_files`` and ``n_bytes`` of each day as readers see it."""
        if not self._glob("writer=*/batch=*"):
            return self.spark.createDataFrame([], "day date, n_rows long, n_files long, n_bytes long")
        files = self._files(self._stored().where(self._current(self._days())))
        return files.groupBy("day").agg(
            F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("n_bytes")
        )

    def snapshot(self) -> Snapshot:
        """The table as it is now, for steps that must agree on it: its files are listed and counted once.

        Appends that arrive later stay out of it.
        """
        now = Snapshot(self._stored().where(self._current(self._days())), {}, {}, {})
        if not self._glob("writer=*/batch=*"):
            return now
        held = self._files(now.rows).where(F.col("day").isNotNull()).groupBy("day", "writer")
        sums = held.agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"), F.max("batch").alias("last"))
        for r in sums.collect():
            now.n_rows[r.day] = now.n_rows.get(r.day, 0) + r.n_rows
            now.n_bytes[r.day] = now.n_bytes.get(r.day, 0) + r.n_bytes
            if r.writer != UPKEEP:
                now.appended.setdefault(r.day, {})[r.writer] = r.last
        return now

    def holds(self, writer: str, batch: int) -> bool:
        """Whether this append was written to the end before."""
        return bool(self._glob(f"writer={writer}/batch={batch}/_SUCCESS"))

    def append(self, rows: DataFrame, writer: str, batch: int) -> None:
        """Add rows; a repeated call for the same writer and batch adds nothing.

        A writer numbers its batches upwards from 0 and writes one at a time.
        """
        if not self.holds(writer, batch):
            self._made.add(f"{writer}/{batch}")
            dealt = rows.select(*self.schema.names).hint("rebalance", self.day)  # few files a day, large days over several tasks
            overwrite_table(dealt, self._folder(writer, batch), [self.day])

    def append_next(self, rows: DataFrame, writer: str) -> None:
        """Add rows as the writer's next batch, for jobs that do not number their runs."""
        done = [int(x.split("/")[1]) for x in self._glob(f"writer={writer}/batch=*/_SUCCESS")]
        self.append(rows, writer, max(done, default=-1) + 1)

    def rewrite(
        self, days: list[date], rows: DataFrame, merged: dict[date, dict[str, int]], n_bytes: dict[date, int] | None = None
    ) -> None:
        """Publish ``rows`` as the new content of ``days``, in place of the appends named in ``merged``.

        A stop before the list of days is in place leaves the old state, and
        the next run writes the same folder again. A day gets at most one
        file for every started 100 MB that it had (``n_bytes``, looked up if
        not given).
        """
        version_path = next_version(self.spark, f"{self.path}/versions")
        version = int(version_path.rsplit("-", 1)[1])
        if n_bytes is None:
            n_bytes = {r.day: r.n_bytes for r in self.contents().where(F.col("day").isin(days)).collect()}
        files = {d: -(-n_bytes[d] // FILE_BYTES) for d in days if d in n_bytes}
        if files:
            share = F.create_map(*[F.lit(x) for d, n in files.items() for x in (d.isoformat(), max(1, n))])[F.col(self.day).cast("string")]
            part = F.pmod(F.xxhash64(*self.keys), F.coalesce(share, F.lit(1)))
            rows = rows.repartition(self.day, part).sortWithinPartitions(self.day, *self.keys)
        self._made.add(f"{UPKEEP}/{version}")
        overwrite_table(rows.select(*self.schema.names), self._folder(UPKEEP, version), [self.day])
        known = self._days()
        for d in days:
            known[d] = _Day(version, {**(known[d].merged if d in known else {}), **merged.get(d, {})})
        listed = [(d, own.version, own.merged) for d, own in known.items()]
        overwrite_table(self.spark.createDataFrame(listed, VERSION_SCHEMA).coalesce(1), version_path)

    def appended(self, days: Column) -> dict[date, dict[str, int]]:
        """Per day, each writer's last batch that is not yet part of a rewrite."""
        new = self._stored().where(self._current(self._days()) & (F.col("writer") != UPKEEP) & days)
        found: dict[date, dict[str, int]] = {}
        for r in new.groupBy(self.day, "writer").agg(F.max("batch").alias("last")).collect():
            found.setdefault(r[0], {})[r.writer] = r.last
        return found

    def compact(self, as_of: datetime, quiet_days: int = 3, now: Snapshot | None = None) -> None:
        """Rewrite closed days that got rows: few files, one row per record.

        A day is closed when it ended ``quiet_days`` before ``as_of``. Rows
        that arrive later than ``now``, a snapshot taken before if not given,
        are merged by the next run.
        """
        first_open = (as_of - timedelta(days=quiet_days)).date()
        now = now or self.snapshot()
        pending = {d: last for d, last in now.appended.items() if d < first_open}
        if pending:
            rows = now.rows.where(F.col(self.day).isin(list(pending)))
            self.rewrite(list(pending), rows.dropDuplicates(self.keys), pending, now.n_bytes)

    def remove_replaced(self) -> list[str]:
        """Remove files that the current version no longer reads; call it when no earlier reader is left.

        Only folders that this object wrote are removed. Those of other runs
        are returned, for whoever looks after the storage. Folder names tell
        which those are, so no file is opened.
        """
        written = set(self._glob("writer=*/batch=*/_SUCCESS"))
        folders = [(w, int(b.removeprefix("batch=")), d.split("=")[1]) for w, b, d in self._found(f"writer=*/batch=*/{self.day}=[0-9]*")]
        listed = self.spark.createDataFrame([x for x in folders if f"{x[0]}/{x[1]}" in written], f"writer string, batch long, {self.day} string")
        hadoop, left = self.spark._jvm.org.apache.hadoop.fs, []
        for r in listed.where(~self._current(self._days())).collect():
            folder = f"{self._folder(r.writer, r.batch)}/{self.day}={r[2]}"
            if f"{r.writer}/{r.batch}" in self._made:
                at = hadoop.Path(folder)
                at.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(at, True)
            else:
                left.append(folder)
        return left
