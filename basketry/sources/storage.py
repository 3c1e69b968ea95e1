"""Sinks: snapshots, partitioned overwrites and checked, staged table writes.

All writes are Parquet through Spark's ``DataFrameWriter``; every write is
read back with the schema the writer knew, so partition columns keep their
type and position and an empty partitioned table still has a schema.

A table lies at its path as plain Parquet, so any reader can open it. A new
version is written beside it, checked, and then takes its place by renaming
folders: first the old table out, then the new one in. A stopped job leaves
readers the complete old table; only for the moment between the two renames
the path holds none. What was replaced stays in a folder that
:func:`replaced_versions` lists. One job at a time may write a table.

Object stores copy files to rename them, and a reader that began before a
replacement loses its files. For tables that many read there,
:mod:`basketry.sources.catalog` publishes versions under a name instead.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class EmptyOutput(ValueError):
    """Refused to write a table without rows."""


class PathExists(FileExistsError):
    """Refused to write to a path that already holds data."""


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach, and an
    unset folder is an error. Only a local-mode session (one machine) with
    no folder set gets a fresh temporary one, registered as its checkpoint
    folder so later calls reuse it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the current call."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written from a frame of ``schema``, restoring column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has another value of one setting for as long as the context lasts."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _files_kept_open(spark: SparkSession, count: int = 4):
    """Tasks keep up to ``count`` partitions' files open, instead of sorting their rows by partition first."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(count))


def _writer(df: DataFrame, partition_by, mode: str, cluster: bool = True):
    if partition_by and cluster:
        # Cluster rows by partition value so each task writes few files, while
        # adaptive execution still splits an oversized day across tasks.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def snapshot(
    df: DataFrame, name: str, base_dir: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` to ``<base_dir>/<name>-<unique>`` and continue from the re-read copy.

    Cuts the lineage: later stages start from the stored files. Refuses an
    existing path and empty data; an empty write is removed again, so no
    readable table is left behind.
    """
    spark = df.sparkSession
    base_dir = base_dir or os.path.join(work_dir(spark), "snapshots")
    path = os.path.join(base_dir, f"{name}-{unique_suffix()}")
    if path_exists(spark, path):
        raise PathExists(path)
    _writer(df, partition_by, "errorifexists").parquet(path)
    out = read_back(spark, path, df.schema)
    if out.isEmpty():
        _delete_own(spark, path)
        raise EmptyOutput(f"snapshot {name} has no rows")
    return out


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, jpath = _fs(spark, target)
    fs.mkdirs(jpath.getParent())
    if not fs.rename(_fs(spark, source)[1], jpath):
        raise OSError(f"could not move {source} to {target}")


def _versions_folder(path: str) -> str:
    parent, name = os.path.split(path)
    return os.path.join(parent, f"_{name}")


def _aside(path: str, kind: str) -> str:
    """A fresh folder beside ``path`` that readers of its parent folder skip."""
    return os.path.join(_versions_folder(path), f"{kind}-{time.time_ns()}-{unique_suffix()}")


def replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders with what earlier writes to ``path`` replaced, oldest first.

    No current table uses them. They can be read as they are, restored, or
    deleted by their owner; this library never deletes them.
    """
    versions = _versions_folder(path.rstrip("/"))
    fs, folder = _fs(spark, versions)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return [os.path.join(versions, n) for n in sorted(names) if n.startswith("replaced-")]


def _swap_in(spark: SparkSession, moves: list[tuple[str, str | None]], path: str) -> None:
    """Put new folders in the place of old ones: pairs of (target, new folder or None to leave none).

    What lay at a target moves to one folder of :func:`replaced_versions`.
    If a move fails, the earlier ones are taken back.
    """
    kept, done = _aside(path, "replaced"), []

    def move(source: str, target: str) -> None:
        _move(spark, source, target)
        done.append((source, target))

    try:
        for target, new in moves:
            if path_exists(spark, target):
                move(target, kept + target[len(path) :])
            if new is not None:
                move(new, target)
    except BaseException:
        for source, target in reversed(done):
            _move(spark, target, source)
        raise


def restore(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version``, one of :func:`replaced_versions` that holds a whole table, the table at ``path`` again."""
    _swap_in(spark, [(path.rstrip("/"), version)], path.rstrip("/"))


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple = (),
    allow_empty: bool = True,
    check=None,
    cluster: bool = True,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it, re-read.

    The new table is written in full to a folder of its own, checked for
    emptiness and by ``check`` (a function of the written rows that raises to
    refuse them), and then moved to ``path``. If anything fails, the new
    folder is removed and the table stays as it was. Emptiness is checked on
    the written rows, because asking ``df`` first would run its plan twice.
    ``cluster`` gathers the rows of a partition before writing; leave it out
    for a handful of partitions, whose rows then pass each task one by one.
    """
    path = path.rstrip("/")

    def whole(written: str) -> list:
        rows = read_back(df.sparkSession, written, df.schema)
        if not allow_empty and rows.isEmpty():
            raise EmptyOutput(f"refusing to replace {path} with an empty table")
        if check is not None:
            check(rows)
        return [(path, written)]

    return _write_and_swap(df, path, list(partition_by), cluster, whole, keep_open=not cluster)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], values: list[str], cluster: bool = True
) -> DataFrame:
    """Replace only the top-level partitions ``<first column>=<value>`` of the table at ``path``.

    A listed value without rows in ``df`` is empty afterwards, rows of ``df``
    with other values are not used, and other partitions keep their files.
    The partitions change one after the other. If the process is killed in
    between, running the same replacement again completes it. ``cluster``
    gathers the rows of a partition before writing; leave it out where few
    tasks hold rows of the same partition already. Returns the whole table,
    re-read.
    """
    path, spark = path.rstrip("/"), df.sparkSession

    def listed(written: str) -> list:
        fs, folder = _fs(spark, path)
        fs.mkdirs(folder)
        names = [f"{partition_by[0]}={value}" for value in values]
        new = {f.getPath().getName() for f in fs.listStatus(_fs(spark, written)[1])}
        return [(f"{path}/{n}", f"{written}/{n}" if n in new else None) for n in names]

    return _write_and_swap(df, path, list(partition_by), cluster, listed)


def _write_and_swap(
    df: DataFrame, path: str, partition_by: list[str], cluster: bool, moves, keep_open: bool = False
) -> DataFrame:
    """Write ``df`` beside ``path`` and make the ``moves`` that are named for the written folder."""
    spark = df.sparkSession
    written = _aside(path, "new")
    try:
        with _files_kept_open(spark) if keep_open else nullcontext():
            _writer(df, partition_by, "errorifexists", cluster).parquet(written)
        _swap_in(spark, moves(written), path)
    finally:
        _delete_own(spark, written)  # all that was not moved
    spark.catalog.refreshByPath(path)
    return read_back(spark, path, df.schema)


def write_partitioned(df: DataFrame, path: str, partition_by=("CALENDAR_DT",)) -> DataFrame:
    """Replace the table at ``path``, partitioned by ``partition_by``, and read it back.

    Every partition of an earlier write to ``path`` is gone from the table,
    whether or not this input has rows for it.
    """
    return replace_table(df, path, partition_by=partition_by)


def write_checked(
    df: DataFrame,
    path: str,
    allow_empty: bool = False,
    partition_by: list[str] | tuple = (),
    check=None,
) -> DataFrame:
    """Write a named output, refusing empty data before anything existing is touched.

    With ``allow_empty`` False an empty input raises :class:`EmptyOutput`
    and any table already at ``path`` stays readable and unchanged; so does
    a ``check`` that raises on the written rows.
    """
    return replace_table(df, path, partition_by=partition_by, allow_empty=allow_empty, check=check)
