"""Versioned tables on plain Parquet.

Parquet has no in-place ``UPDATE`` and overwriting a path that the plan still
reads destroys the input.  So a table is a folder of versions::

    <root>/v=000001/part-*.parquet + _SUCCESS
    <root>/v=000002/...
    <root>/v=000002-<attempt>/...   a retry next to an incomplete attempt

:func:`publish` writes a result into a folder that does not exist yet; Spark's
commit protocol writes ``_SUCCESS`` last, so a version is complete exactly
when one of its attempt folders has that marker.  Readers take the newest
complete version.  Nothing is ever overwritten or deleted: earlier versions
and abandoned attempts stay where they are.  One writer per table is assumed.

All file-system calls go through Hadoop's ``FileSystem`` of the session, so
the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")
COMPLETE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a header-only CSV) from the driver."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def _attempts(spark: SparkSession, root: str) -> dict[int, list[str]]:
    found: dict[int, list[str]] = {}
    for name in sorted(list_dir(spark, root)):
        m = _VERSION.match(name)
        if m:
            found.setdefault(int(m.group(1)), []).append(f"{root.rstrip('/')}/{name}")
    return found


def complete_dir(spark: SparkSession, root: str, version: int) -> str | None:
    """The first complete attempt folder of ``version``, or None."""
    for path in _attempts(spark, root).get(version, []):
        if exists(spark, f"{path}/{COMPLETE}"):
            return path
    return None


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        v for v, paths in _attempts(spark, root).items()
        if any(exists(spark, f"{p}/{COMPLETE}") for p in paths)
    )


def all_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(_attempts(spark, root))


def is_published(spark: SparkSession, root: str, version: int) -> bool:
    return complete_dir(spark, root, version) is not None


def publish(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table at ``root`` and return its number.

    With ``version`` given (for instance a streaming batch id) an already
    complete version is left as it is, which makes a replayed batch a no-op;
    next to an incomplete attempt a new attempt folder is written.
    """
    spark = df.sparkSession
    if version is None:
        known = all_versions(spark, root)
        version = (known[-1] + 1) if known else 1
    elif is_published(spark, root, version):
        return version
    target = version_dir(root, version)
    if exists(spark, target):
        target = f"{target}-{attempt_id()}"
    df.write.mode("errorifexists").parquet(target)
    return version


def read_current(spark: SparkSession, root: str, schema: StructType,
                 fallback: DataFrame | None = None) -> DataFrame:
    """The newest complete version, or ``fallback`` when none is published yet."""
    versions = complete_versions(spark, root)
    if not versions:
        if fallback is None:
            raise FileNotFoundError(f"no complete version under {root}")
        return fallback
    return read_version(spark, root, versions[-1], schema)


def read_version(spark: SparkSession, root: str, version: int, schema: StructType) -> DataFrame:
    path = complete_dir(spark, root, version)
    if path is None:
        raise FileNotFoundError(f"version {version} under {root} is not complete")
    return spark.read.schema(schema).parquet(path)


def write_attempt(df: DataFrame, root: str) -> str:
    """Write ``df`` into a fresh attempt folder under ``root``; return its path."""
    path = f"{root.rstrip('/')}/attempt={attempt_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_attempts(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """Read, for each ``<root>/<part>/`` folder, its first complete attempt.

    Used for per-batch tables: a batch replayed after a stop writes a second
    attempt, and only one of them is read.
    """
    paths = []
    for part in sorted(list_dir(spark, root)):
        for attempt in sorted(list_dir(spark, f"{root}/{part}")):
            candidate = f"{root}/{part}/{attempt}"
            if attempt.startswith("attempt=") and exists(spark, f"{candidate}/{COMPLETE}"):
                paths.append(candidate)
                break
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def new_area(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one execution's outputs, under the session's shared
    checkpoint folder (``spark.checkpoint.dir``), never a machine-local one."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running jobs "
            "that write tables"
        )
    return f"{base.rstrip('/')}/price_ledger/{purpose}-{uuid.uuid4().hex[:12]}"
