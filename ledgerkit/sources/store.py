"""A warehouse of Parquet tables under one root folder.

Each table starts at ``<root>/<layer>/<name>``; date-sliced marts are
partitioned by their slice columns so a day or period can be replaced alone
and reads prune to it.  Writes go through Spark's commit protocol: a job that
fails (a violated check raises inside the plan) commits nothing, so the
target stays as it was.

Tables that are replaced as a whole, or changed together, get new folders.
A small file in ``<root>/_commits`` names the folders of all such tables, and
the newest file counts.  So a change to several tables appears at once when
its file does, and a job that stops at any earlier point changes nothing.
Nothing is renamed but that file.

Large tables with a key are cut into buckets of keys, each with a folder of its
own.  An upsert rewrites the buckets that its keys fall into; the commit names
the other buckets' folders again, whose files stay as they are.

Tables ``by_spans`` hold values that seldom change from day to day.  Each write
gives some days new rows in a folder of its own, named by these days, and the
newest folder with a day counts for it.  Such rows are never sorted by day.

The store assumes a single writer; a second one that commits at the same time
fails.  Staging copies and stream checkpoints go to the shared folder the
session names in ``spark.checkpoint.dir``, and under the warehouse root only
when that setting is absent.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import as_date
from ledgerkit.operators.spans import as_spans, over_days
from ledgerkit.schemas import DATA_LOGS, TableSpec
from ledgerkit.sources.tables import conform_columns

RUNS_FOLDER = "ledgerkit-runs"
#: Bytes of files in a bucket when a table is cut.
BUCKET_BYTES = 256 << 20
#: A table is cut, or cut anew, once its buckets are so many times larger.
BUCKET_GROWTH = 4
#: A commit names the folder of each bucket, so their number is bounded.
MOST_BUCKETS = 4096

_bucket_folder = re.compile(r"-of-(\d+)/bucket=(\d+)$")
_days_folder = re.compile(r"/days=(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)_\w+$")


def _warehouse_base(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def empty_like_schema(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """No rows, the declared schema of a table."""
    return spark.createDataFrame([], spec.schema)


def key_bucket(spec: TableSpec, buckets: int) -> Column:
    """The bucket of a row's key; keys of other types are converted first, since types hash differently."""
    return F.pmod(F.xxhash64(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.key]), F.lit(buckets)).cast("int")


def bucket_count(folders: Sequence[str]) -> int:
    """How many buckets a table's folders form; 1 if it isn't cut, or rows were added outside its buckets."""
    found = [_bucket_folder.search(f) for f in folders]
    return int(found[0][1]) if found and all(found) else 1


def days_in_force(folders: Sequence[str]) -> list[tuple[str, dt.date, dt.date]]:
    """The days that count from each folder of a table by spans, oldest folder first: all that no later folder has."""
    found, later = [], []
    for folder in reversed(folders):
        first, last = (dt.date.fromisoformat(d) for d in _days_folder.search(folder).groups())
        left = [(first, last)]
        for a, b in later:
            around = [piece for s, e in left for piece in ((s, min(e, a - dt.timedelta(days=1))), (max(s, b + dt.timedelta(days=1)), e))]
            left = sorted({(s, e) for s, e in around if s <= e})
        found += [(folder, s, e) for s, e in left]
        later.append((first, last))
    return found[::-1]


class Warehouse:
    """Tables of one warehouse root plus its audit log."""

    def __init__(self, spark: SparkSession, root: str, bucket_bytes: int = BUCKET_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_bytes = bucket_bytes
        self.run_id = uuid.uuid4().hex[:12]
        self._seq = 0
        self._staged: list[str] = []
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if shared:
            self.work_root = f"{shared.rstrip('/')}/ledgerkit/{self.root.rsplit('/', 1)[-1]}-{self.run_id}"
        else:
            self.work_root = f"{self.root}/_work"

    def work_path(self, name: str) -> str:
        """A folder for staging copies or checkpoints, unique to this warehouse object."""
        return f"{self.work_root}/{name}"

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "run") -> Warehouse:
        """A new, empty warehouse under the session's shared warehouse folder."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        root = f"{_warehouse_base(spark)}/{RUNS_FOLDER}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
        return cls(spark, root)

    # -- paths and reads -------------------------------------------------

    def path(self, spec: TableSpec | str) -> str:
        """The folder that rows are added to."""
        if isinstance(spec, str):
            return f"{self.root}/{spec}"
        return self._folders(spec)[-1]

    def _folders(self, spec: TableSpec) -> list[str]:
        own = f"{spec.layer}/{spec.name}"
        return [f"{self.root}/{folder}" for folder in self._committed()[1].get(own, [own])]

    def _reader(self, spec: TableSpec, folders: Sequence[str] | None = None) -> DataFrame:
        # The declared schema: no inference pass, and a table written with no
        # rows still reads, as an empty table.
        return self.spark.read.schema(spec.schema).parquet(*(folders or self._folders(spec)))

    def exists(self, spec: TableSpec) -> bool:
        """Whether the table was ever written."""
        return f"{spec.layer}/{spec.name}" in self._committed()[1] or self._files().exists(self._jpath(self.path(spec)))

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's rows; a table that was never written, or whose files are gone, raises."""
        if spec.by_spans:
            return conform_columns(over_days(self.read_spans(spec)), spec)
        return conform_columns(self._reader(spec), spec)

    def read_if_written(self, spec: TableSpec) -> DataFrame:
        """The table's rows, or no rows with its schema if it was never written."""
        return self.read(spec) if self.exists(spec) else empty_like_schema(self.spark, spec)

    def read_spans(self, spec: TableSpec, start: str | dt.date = dt.date.min, end: str | dt.date = dt.date.max) -> DataFrame:
        """The rows of ``[start, end]`` of a table by spans: ``first_day, last_day`` and the columns besides ``on_date``."""
        own = [(f, max(a, as_date(start)), min(b, as_date(end))) for f, a, b in days_in_force(self._committed()[1].get(f"{spec.layer}/{spec.name}", []))]
        own = [(f"{self.root}/{f}", a, b) for f, a, b in own if a <= b]
        columns = ", ".join(f"{c} {t.simpleString()}" for c, t in spec.columns if c != "on_date")
        schema = f"first_day date, last_day date, {columns}"
        if not own:
            return self.spark.createDataFrame([], schema)
        paths = sorted({f for f, _, _ in own})
        rows = self.spark.read.schema(f"{schema}, days string").option("basePath", f"{self.root}/{spec.layer}/{spec.name}").parquet(*paths)
        days = self.spark.createDataFrame([(f.rsplit("=", 1)[1], a, b) for f, a, b in own], "days string, _from date, _to date")
        cut = rows.join(F.broadcast(days), "days").withColumns({"first_day": F.greatest("first_day", "_from"), "last_day": F.least("last_day", "_to")})
        return cut.filter(F.col("first_day") <= F.col("last_day")).drop("days", "_from", "_to")

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        """Declare each table with its typed schema if it does not exist yet."""
        for spec in specs:
            if not self.exists(spec):
                self._writer(empty_like_schema(self.spark, spec), spec, "errorifexists").parquet(self.path(spec))

    # -- writes ----------------------------------------------------------

    def _writer(self, df: DataFrame, spec: TableSpec, mode: str, together: bool = False):
        rows = conform_columns(df, spec)
        if not spec.partition_by:
            return rows.write.mode(mode)
        if together:
            return rows.write.mode(mode).partitionBy(*spec.partition_by)
        # Rebalance on the slice columns: each slice lands in few tasks, so a
        # write makes a few files per slice instead of one per task and
        # slice, and AQE splits an oversized slice over several tasks.
        return rows.hint("rebalance", *spec.partition_by).write.mode(mode).partitionBy(*spec.partition_by)

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Add rows without any conflict handling."""
        if bucket_count(self._folders(spec)) > 1:
            with self.change() as change:
                change.append(df, spec)
            return
        self._writer(df, spec, "append").parquet(self.path(spec))

    def replace_all(self, df: DataFrame, spec: TableSpec) -> None:
        """Truncate and reload the table; ``df`` may read the table itself."""
        with self.change() as change:
            change.replace(df, spec)

    def replace_days(self, df: DataFrame, spec: TableSpec, start: str | dt.date, end: str | dt.date) -> None:
        """Give ``[start, end]`` of a table by spans the rows of ``df``, by day or by spans; days without rows become empty."""
        with self.change() as change:
            change.replace_days(df, spec, start, end)

    def merge(self, incoming: DataFrame, spec: TableSpec, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Change the rows that share keys with ``incoming``; see :meth:`Change.merge`."""
        with self.change() as change:
            change.merge(incoming, spec, merged)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Change several tables together: all of them when the block ends, none if it fails.

        The old rows stay in their folders, which are left to the retention of
        the warehouse; until then, ``undo`` brings them back.
        """
        number, folders = self._committed()
        change = Change(self, folders)
        yield change
        self._commit(number + 1, {**folders, **change.folders})

    def undo(self) -> None:
        """Bring back the tables of the last change as they were before it.

        Slices replaced and rows added in place since then stay in the folders
        that they were written to.
        """
        number, _ = self._committed()
        if not number:
            raise ValueError("no change to undo")
        self._commit(number + 1, self._read_commit(number - 1) if number > 1 else {})

    # -- commits ----------------------------------------------------------

    def _jpath(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._jpath(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _size(self, folders: Iterable[str]) -> int:
        """Bytes of all files in some of the warehouse's folders."""
        files = self._files()
        return sum(files.getContentSummary(self._jpath(f"{self.root}/{f}")).getLength() for f in folders)

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def _committed(self) -> tuple[int, dict[str, list[str]]]:
        """The number of the newest commit and the folders it names; 0 without one."""
        files, folder = self._files(), self._jpath(f"{self.root}/_commits")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))), default=0)
        return number, self._read_commit(number) if number else {}

    def _read_commit(self, number: int) -> dict[str, list[str]]:
        stream = self._files().open(self._jpath(self._commit_path(number)))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, folders: dict[str, list[str]]) -> None:
        """Write the commit under another name first, so that it is never seen half-written."""
        files, target = self._files(), self._jpath(self._commit_path(number))
        draft = self._jpath(f"{self.root}/_commits/_{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(folders).encode()))
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise OSError(f"another job has changed the tables of {self.root} since this one began")

    def replace_slices(self, df: DataFrame, spec: TableSpec, slices: Iterable[tuple] | None = None, together: bool = False) -> None:
        """Replace the named partition slices with the rows of ``df``.

        Partitions present in ``df`` are overwritten in one job (dynamic
        partition overwrite); a named slice that came out empty is cleared as
        well, so a recomputed day that lost all its rows is emptied.
        ``slices`` holds tuples of partition values, in ``partition_by`` order.
        Rows whose slices are each in one task already (``together``) are written from there.
        """
        cols = spec.partition_by
        obs = Observation(f"slices_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.collect_set(F.struct(*cols)).alias("written"))
        (
            self._writer(observed, spec, "overwrite", together)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path(spec))
        )
        if slices is None:
            return
        written = self._observed_slices(obs, df)
        empty = [tuple(s) for s in slices if tuple(s) not in written]
        if not empty:
            return
        data_schema = spec.schema
        for c in cols:
            data_schema = type(data_schema)([f for f in data_schema.fields if f.name != c])
        blank = self.spark.createDataFrame([], data_schema)
        for values in empty:
            sub = "/".join(f"{c}={v}" for c, v in zip(cols, values))
            path = f"{self.path(spec)}/{sub}"
            if self._slice_exists(path, data_schema):
                blank.write.mode("overwrite").parquet(path)

    def _slice_exists(self, path: str, schema) -> bool:
        """Whether one slice folder exists; only the named slice is looked up."""
        try:
            self.spark.read.schema(schema).parquet(path)
            return True
        except AnalysisException:
            return False

    @staticmethod
    def _observed_slices(obs: Observation, df: DataFrame) -> set[tuple]:
        """The slice values a write produced, from its observed metrics.

        A write of no rows reports no metrics; that case is confirmed with an
        emptiness check so that a written slice is never taken for empty.
        """
        try:
            return {tuple(r) for r in obs.get["written"]}
        except Exception:
            if df.isEmpty():
                return set()
            raise

    def stage(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return a reader of it.

        This cuts the lineage, so the staged rows no longer depend on the
        table about to be replaced.
        """
        path = self.work_path(f"staging/{spec.name}-{uuid.uuid4().hex[:8]}")
        conform_columns(df, spec).write.mode("errorifexists").parquet(path)
        self._staged.append(path)
        return conform_columns(self.spark.read.parquet(path), spec)

    def next_seq(self) -> int:
        self._seq += 1
        return self._seq

    # -- audit -----------------------------------------------------------

    def audit(self, events: Sequence[tuple[str, str, str, str, str | None]]) -> None:
        """Append audit rows ``(event, object_name, schema_name, status, value)``."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for event, obj, schema, status, value in events:
            rows.append((self.run_id, self.next_seq(), now, event, obj, schema, status, value))
        self.spark.createDataFrame(rows, DATA_LOGS.schema).coalesce(1).write.mode("append").parquet(
            self.path(DATA_LOGS)
        )

    def audit_log(self) -> DataFrame:
        return self.read_if_written(DATA_LOGS)


class Change:
    """Tables as they will be once a change is committed; reads see its own writes."""

    def __init__(self, wh: Warehouse, committed: dict[str, list[str]]):
        self.wh, self.committed, self.folders = wh, committed, {}

    def _now(self, spec: TableSpec) -> list[str]:
        own = f"{spec.layer}/{spec.name}"
        old = self.committed.get(own, [own] if self.wh.exists(spec) else [])
        return self.folders.get(own, old)

    def _written(self, df: DataFrame, spec: TableSpec) -> str:
        folder = f"{spec.layer}/{spec.name}.{uuid.uuid4().hex[:12]}"
        self.wh._writer(df, spec, "errorifexists").parquet(f"{self.wh.root}/{folder}")
        return folder

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's rows with the changes so far."""
        return conform_columns(self.wh._reader(spec, [f"{self.wh.root}/{f}" for f in self._now(spec)]), spec)

    def replace(self, df: DataFrame, spec: TableSpec) -> None:
        """Give the table the rows of ``df``, which may read it."""
        self.folders[f"{spec.layer}/{spec.name}"] = [self._written(df, spec)]

    def replace_days(self, df: DataFrame, spec: TableSpec, start: str | dt.date, end: str | dt.date) -> None:
        """Give ``[start, end]`` of a table by spans the rows of ``df``; its other days stay."""
        own = f"{spec.layer}/{spec.name}"
        folder = f"{own}/days={as_date(start)}_{as_date(end)}_{uuid.uuid4().hex[:12]}"
        columns = [F.col(c).cast(t).alias(c) for c, t in spec.columns if c != "on_date"]
        as_spans(df).select("first_day", "last_day", *columns).write.parquet(f"{self.wh.root}/{folder}")
        folders = [*self.folders.get(own, self.committed.get(own, [])), folder]
        used = {f for f, _, _ in days_in_force(folders)}
        self.folders[own] = [f for f in folders if f in used]

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Add rows in a folder of their own; the old rows are not copied."""
        if spec.partition_by:
            raise ValueError(f"{spec.name} is partitioned; replace its slices instead")
        self.folders[f"{spec.layer}/{spec.name}"] = [*self._now(spec), self._written(df, spec)]

    def merge(self, incoming: DataFrame, spec: TableSpec, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Change the rows that share keys with ``incoming``.

        ``merged`` gets the table's rows from all buckets with such keys and
        returns what they become.  It may change or add rows with keys of
        ``incoming`` only.  Other buckets are neither read nor written.

        A small table is one bucket.  Once it has grown to several times the
        wanted size, or its buckets have, it is rewritten whole in more of
        them.  Keys are spread by hash, so the buckets read tell the size of
        all.
        """
        if spec.partition_by:
            raise ValueError(f"{spec.name} is partitioned; replace its slices instead")
        now = self._now(spec)
        buckets, old = bucket_count(now), now
        if buckets > 1:
            touched = {row[0] for row in incoming.select(key_bucket(spec, buckets)).distinct().collect()}
            old = [f for f in now if int(_bucket_folder.search(f)[2]) in touched]
        size = self.wh._size(old) * len(now) / max(len(old), 1)
        if size > BUCKET_GROWTH * buckets * self.wh.bucket_bytes and buckets < MOST_BUCKETS:
            buckets, old = min(MOST_BUCKETS, math.ceil(size / self.wh.bucket_bytes)), now
        if old or buckets == 1:
            rows = conform_columns(self.wh._reader(spec, [f"{self.wh.root}/{f}" for f in old]), spec)
        else:
            rows = empty_like_schema(self.wh.spark, spec)
        kept = [f for f in now if f not in set(old)]
        new = self._written_in_buckets(merged(rows), spec, buckets) if buckets > 1 else [self._written(merged(rows), spec)]
        self.folders[f"{spec.layer}/{spec.name}"] = kept + new

    def _written_in_buckets(self, df: DataFrame, spec: TableSpec, buckets: int) -> list[str]:
        folder = f"{spec.layer}/{spec.name}.{uuid.uuid4().hex[:12]}-of-{buckets}"
        path = f"{self.wh.root}/{folder}"
        rows = conform_columns(df, spec).withColumn("bucket", key_bucket(spec, buckets))
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        names = [f.getPath().getName() for f in self.wh._files().listStatus(self.wh._jpath(path))]
        return [f"{folder}/{name}" for name in sorted(names) if name.startswith("bucket=")]


class ProcedureAudit:
    """The five audit rows of a mart procedure call.

    Those about the table are written once its rows are in place: ``CALL
    PROCEDURE`` started, ``DELETE FROM TABLE`` completed, ``INSERT
    INTO TABLE`` started and completed, ``CALL PROCEDURE`` completed.
    """

    def __init__(self, wh: Warehouse, procedure: str, schema: str, table: str, value: str):
        self.wh, self.procedure, self.schema, self.table, self.value = wh, procedure, schema, table, value

    def __enter__(self) -> ProcedureAudit:
        p, v = self.procedure, self.value
        self.wh.audit(
            [
                ("CALL PROCEDURE", p, self.schema, "STARTED", v),
            ]
        )
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            self.wh.audit(
                [
                    ("DELETE FROM TABLE", self.table, "dm", "COMPLETED", self.value),
                    ("INSERT INTO TABLE", self.table, "dm", "STARTED", self.value),
                    ("INSERT INTO TABLE", self.table, "dm", "COMPLETED", self.value),
                    ("CALL PROCEDURE", self.procedure, self.schema, "COMPLETED", self.value),
                ]
            )
