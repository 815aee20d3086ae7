"""A versioned table store on plain Parquet with atomic replace.

No transactional table format is assumed. Every write goes to a fresh version
folder ``<root>/<table>/v=<version>``; only after Spark's job commit has finished
are its rows appended to the store's manifest (itself an append-only Parquet
table), in one file for all tables of a commit. Readers resolve a table through
the manifest, so they see the previous complete state until then, and a failed
or half-written version is simply never referenced. Streams tag a commit with
their id and batch, so that a repeated batch can be recognised and skipped.

A table is either a list of parts, which streams append to, or keyed: split into
buckets by a hash of its key. How many there are follows the size of the table
and is recorded with it. A change to a keyed table reads and rewrites only the
buckets of its keys, and a lookup reads one.

All reads and writes go through the DataFrame API, so the store works on any
Hadoop-compatible file system a cluster shares (HDFS, object stores).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = (
    "table STRING, version STRING, path STRING, rows BIGINT, op STRING, bucket INT, buckets INT, "
    "schema STRING, batch_id BIGINT, stream STRING, committed_at TIMESTAMP"
)

# Parts that a table may have before maintenance rewrites them as one.
MAX_PARTS = 64

# Rows that a bucket of a keyed table should hold, about one file's worth.
BUCKET_ROWS = 1_000_000

# Deletes the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Version folders that this process has written; only these are ever removed.
WRITTEN: set[str] = set()


class Part(NamedTuple):
    """A written version, or one bucket of it, and what it does to its table: ``replace``, ``append`` or ``bucket``."""

    table: str
    version: str
    path: str
    rows: int | None = None
    op: str = "replace"
    bucket: int | None = None
    buckets: int | None = None
    schema: str | None = None


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's ``spark.checkpoint.dir`` for one run.

    Stores, stream checkpoints and lineage cuts must live on storage every
    executor shares, which is what that setting names on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for results that several steps use."""
    conf, path = df.sparkSession.conf, shared_folder(df.sparkSession, name)
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder or a pattern."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return found is not None and len(found) == 1 and found[0].isFile()


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a whole number or a timestamp."""
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


class TableStore:
    """Named tables with versioned, atomically committed changes."""

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self.bucket_rows = bucket_rows
        self._seen: list[dict] | None = None

    def snapshot(self) -> TableStore:
        """The store as it is now: reads the manifest once and doesn't see later commits, its own included."""
        view = TableStore(self.spark, self.root, self.bucket_rows)
        view._seen = self._current()
        return view

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _current(self, *tables: str) -> list[dict]:
        """The manifest rows that make up the given tables (or all), oldest first.

        These are the last replacement of a table and what came after it, of a bucket only its newest version.
        """
        if self._seen is not None:
            return [part for part in self._seen if not tables or part["table"] in tables]
        manifest = self._manifest()
        if manifest is None:
            return []
        order = F.struct("committed_at", "version")
        mine = manifest.where(F.col("table").isin(*tables)) if tables else manifest
        last = mine.where("op = 'replace'").groupBy(F.col("table").alias("of")).agg(F.max(order).alias("last"))
        since = mine.join(last, (F.col("table") == F.col("of")) & (order >= F.col("last")))
        newest = since.groupBy("table", F.coalesce(F.col("bucket").cast("string"), "version")).agg(
            F.max_by(F.struct(*mine.columns), order).alias("part"))
        return [row.asDict() for row in newest.select("part.*").orderBy("committed_at", "version").collect()]

    def _parts(self, table: str) -> list[dict]:
        parts = self._current(table)
        if not parts:
            raise KeyError(f"table {table!r} has no committed version in {self.root}")
        return parts

    def last_batch(self, table: str) -> int | None:
        """Largest stream batch id committed for ``table``, or None."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.where(F.col("table") == table).agg(F.max("batch_id")).first()
        return row[0]

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Whether the stream has committed this batch before."""
        manifest = self._manifest()
        return manifest is not None and not manifest.where(
            (F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty()

    def exists(self, table: str) -> bool:
        return bool(self._current(table))

    def paths(self, table: str) -> list[str]:
        return [p["path"] for p in self._parts(table) if p["bucket"] != -1]

    def read(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows of ``table``; of a keyed table, those of some ``buckets`` only if they are given."""
        return self._read(self._parts(table), buckets)

    def _read(self, parts: list[dict], buckets: Iterable[int] | None = None) -> DataFrame:
        wanted = None if buckets is None else set(buckets)
        paths = [p["path"] for p in parts if p["bucket"] != -1 and (wanted is None or p["bucket"] in wanted)]
        schema = next((p["schema"] for p in parts if p["schema"]), None)
        if schema is None:
            return self.spark.read.parquet(*paths)
        schema = StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def parts_of_others(self, table: str, stream: str | None) -> DataFrame | None:
        """The rows of ``table`` that streams other than ``stream`` have committed, or None if there are none."""
        paths = [p["path"] for p in self._parts(table) if p["rows"] and (stream is None or p["stream"] != stream)]
        return self.spark.read.parquet(*paths) if paths else None

    def compact(self, tables: Sequence[str], max_parts: int = MAX_PARTS) -> None:
        """Rewrite those of ``tables`` that have more than ``max_parts`` parts; their rows stay the same."""
        for table in tables:
            parts = self._parts(table)
            streams = {p["stream"] for p in parts if p["rows"]}
            if len(parts) > max_parts:
                self.commit([self.stage(table, self._read(parts))[1]], stream=streams.pop() if len(streams) == 1 else None)

    def write(self, table: str, df: DataFrame, batch_id: int | None = None) -> int:
        """Write ``df`` as the new version of ``table`` and commit it; return its row count."""
        return self.write_many({table: df}, batch_id)[table]

    def write_many(self, tables: dict[str, DataFrame], batch_id: int | None = None) -> dict[str, int]:
        """Write several tables and commit them together: either all become visible or none does."""
        staged = [self.stage(table, df)[1] for table, df in tables.items()]
        self.commit(staged, batch_id)
        return {part.table: part.rows for part in staged}

    def export(self, table: str, df: DataFrame, fmt: str, options: dict[str, str] | None = None) -> str:
        """Write ``df`` in any format Spark can write and return the new copy's folder.

        The copy replaces the one :meth:`paths` named before, once it is complete.
        """
        version, path = self._new_version(table)
        df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
        self.commit([Part(table, version, path)])
        return path

    def _new_version(self, table: str) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table}/v={version}"
        WRITTEN.add(path)
        return version, path

    def stage(self, table: str, df: DataFrame, op: str = "replace") -> tuple[DataFrame, Part]:
        """Write ``df`` as an uncommitted version; return it read back and its manifest entry.

        ``op`` says what the version does to the table: ``replace`` it or ``append`` to it.
        Staged data is invisible to readers of ``table`` until :meth:`commit`.
        Reading the staged copy lets later steps of the same job reuse it
        without recomputing its lineage.
        """
        version, path = self._new_version(table)
        df.write.mode("errorifexists").parquet(path)
        staged = self.spark.read.parquet(path)
        return staged, Part(table, version, path, staged.count(), op)

    def stage_keyed(
        self, table: str, df: DataFrame, key: str, buckets: int | None = None, op: str = "replace",
    ) -> tuple[DataFrame, list[Part]]:
        """Like :meth:`stage` for a keyed table, sorted by ``key`` within its buckets.

        Without ``buckets``, ``df`` is counted to find how many the table needs. A bucket
        that holds a hot key is written by several tasks, as adaptive execution divides it.
        """
        buckets = buckets or df.count() // self.bucket_rows + 1
        version, path = self._new_version(table)
        placed = df.withColumn("_bucket", bucket_of(key, buckets)).hint("rebalance", "_bucket")
        placed.sortWithinPartitions("_bucket", key).write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        schema = df.schema.json()
        staged = self.spark.read.schema(StructType.fromJson(json.loads(schema)).add("_bucket", IntegerType())).parquet(path)
        found = staged.groupBy("_bucket").count().collect()
        parts = [Part(table, version, f"{path}/_bucket={b}", n, op, b, buckets) for b, n in found]
        if op == "replace":
            parts.append(Part(table, version, path, 0, op, -1, buckets, schema))
        return staged.drop("_bucket"), parts

    def write_keyed(self, table: str, df: DataFrame, key: str) -> int:
        """Write ``df`` as the new version of a keyed table and commit it; return its row count."""
        parts = self.stage_keyed(table, df, key)[1]
        self.commit(parts)
        return sum(part.rows for part in parts)

    def touched(self, table: str, keys: DataFrame, key: str) -> list[int]:
        """The buckets of a keyed table that the given keys belong to."""
        buckets = self._parts(table)[-1]["buckets"]
        return sorted(r[0] for r in keys.select(bucket_of(key, buckets)).distinct().collect())

    def lookup(self, table: str, key: str, value: int) -> DataFrame:
        """The rows of a keyed table with one key value, read from its bucket."""
        keys = self.spark.range(1).select(F.lit(value).alias(key))
        return self.read(table, self.touched(table, keys, key)).where(F.col(key) == value)

    def stage_changes(
        self, table: str, changes: DataFrame, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> tuple[DataFrame, list[Part]]:
        """Stage new versions of the buckets that ``changes`` touch; return their rows and manifest entries.

        ``combine(old, changes)`` gives the new rows, all of keys that one of the two has. A table that
        has outgrown its buckets is dealt to more of them, which happens once per doubling.
        """
        parts = self._parts(table)
        buckets, rows = parts[-1]["buckets"], sum(p["rows"] for p in parts)
        if rows > 2 * self.bucket_rows * buckets:
            return self.stage_keyed(table, combine(self._read(parts), changes), key, 2 * rows // self.bucket_rows)
        old = self._read(parts, self.touched(table, changes, key))
        return self.stage_keyed(table, combine(old, changes), key, buckets, "bucket")

    def commit(self, parts: list[Part], batch_id: int | None = None, stream: str | None = None) -> None:
        """Make staged versions visible together, tagged with the batch they come from."""
        entry = self.spark.createDataFrame(parts, MANIFEST_SCHEMA.split(", batch_id")[0]).select(
            "*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(stream).cast("string").alias("stream"),
            F.current_timestamp().alias("committed_at"))
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def clean(self) -> list[str]:
        """Remove what this process wrote to the store and no table refers to any more; return the removed folders.

        That is replaced versions and buckets, and what failed runs left. Call it
        while no job is writing and no reader is using an older version. Folders of other processes stay.
        """
        used = {p["path"] for p in self._current()}
        manifest = self._manifest()
        known = {r[0] for r in manifest.select("path").distinct().collect()} if manifest is not None else set()
        folders = {path for path in WRITTEN if path.startswith(f"{self.root}/")}
        kept = {path for path in folders if any(u == path or u.startswith(f"{path}/") for u in used)}
        buckets = {p for p in known - used if any(p.startswith(f"{path}/") for path in kept)}
        removed = []
        for path in sorted((folders - kept) | buckets):
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            if place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True):
                removed.append(path)
        WRITTEN.difference_update(folders - kept)
        return removed
