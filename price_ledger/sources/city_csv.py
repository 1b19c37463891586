"""Per-city CSV snapshots of price runs, and the manifest of written cities.

Layout::

    <base>/files/attempt=<id>/run=<run_id>/code=<city_code>/part-*.csv   one file per city
    <base>/manifest/part-*.parquet                                      appended after the files

Each file has a header and the staging columns (country, city_code, city,
category_code, category, name, price).  Every value is quoted and white space
is never trimmed, so labels with quotes, commas, line breaks and leading or
trailing spaces read back exactly, and empty strings stay empty.  A city
without rows gets a header-only file, written from the driver because Spark
writes no folder for an empty partition.

A city is written by one task (one file per city).  Every execution writes
into its own attempt folder and never replaces or removes files; a manifest
row is appended only once the write that produced its file has committed, so
a rerun after a stop writes only the cities without a manifest row, and
readers take each city's latest manifest row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.sources import versions

STAGE_COLUMNS = [f.name for f in schemas.PRICE_STAGE.fields]
_WRITE_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A NULL marker that never occurs in text, so that "" reads back as "".
_NULL_MARKER = "\u0001"
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def files_root(base: str) -> str:
    return f"{base.rstrip('/')}/files"


def manifest_root(base: str) -> str:
    return f"{base.rstrip('/')}/manifest"


def _escape(spark: SparkSession, value: str) -> str:
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)


def attempt_dir(base: str, attempt: str) -> str:
    return f"{files_root(base)}/attempt={attempt}"


def city_dir(spark: SparkSession, base: str, run_id: str, attempt: str, city_code: str) -> str:
    return f"{attempt_dir(base, attempt)}/run={_escape(spark, run_id)}/code={_escape(spark, city_code)}"


def write_city_csv(rows: DataFrame, cities: DataFrame, base: str, run_id: str | None = None,
                   written_at=None) -> DataFrame:
    """Write one CSV file per run and city of ``cities`` holding its ``rows``; of ``run_id`` alone, if given.

    ``rows``: conformed price observations (staging columns and run_id).
    ``cities``: the (run_id, city_code) pairs to write.  Returns the manifest
    rows appended: run_id, city_code, n_rows, path, written_at.
    """
    spark = rows.sparkSession
    if run_id is not None:
        rows, cities = rows.where(F.col("run_id") == run_id), cities.where(F.col("run_id") == run_id)
    file = ["run_id", "city_code"]
    targets = cities.select(*file).distinct()
    data = rows.join(targets, file, "left_semi")
    counts = targets.join(
        data.groupBy(*file).agg(F.count(F.lit(1)).alias("n_rows")), file, "left"
    ).select(*file, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    # One row per file to write: metadata, bounded by the number of cities and runs.
    plan = [tuple(r) for r in counts.collect()]
    if not plan:
        return spark.createDataFrame([], schemas.MANIFEST)

    attempt = versions.attempt_id()
    (
        data.select(*STAGE_COLUMNS, F.col("run_id").alias("run"), F.col("city_code").alias("code"))
        .repartition("run", "code")
        .write.mode("errorifexists").options(**_WRITE_OPTIONS)
        .partitionBy("run", "code").csv(attempt_dir(base, attempt))
    )
    header = ",".join(f'"{c}"' for c in STAGE_COLUMNS) + "\n"
    for run, city_code, n in plan:
        if n == 0:
            versions.write_text(
                spark, f"{city_dir(spark, base, run, attempt, city_code)}/part-00000-header-only.csv",
                header,
            )
    stamp = F.lit(written_at or dt.datetime.now(dt.timezone.utc))
    manifest = spark.createDataFrame(
        [(r, c, n, city_dir(spark, base, r, attempt, c)) for r, c, n in plan],
        "run_id string, city_code string, n_rows bigint, path string",
    ).withColumn("written_at", stamp)
    manifest = manifest.select(*[f.name for f in schemas.MANIFEST.fields])
    manifest.write.mode("append").parquet(manifest_root(base))
    return manifest


def read_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Manifest rows appended under ``base`` (empty when nothing was written)."""
    root = manifest_root(base)
    if not versions.exists(spark, root):
        return spark.createDataFrame([], schemas.MANIFEST)
    return spark.read.schema(schemas.MANIFEST).parquet(root)


def latest_files(manifest: DataFrame, run_id: str) -> list[str]:
    """The file folder of each city's latest manifest row for ``run_id``.

    One row per city written: metadata, bounded by the number of cities.
    """
    latest = (
        manifest.where(F.col("run_id") == run_id)
        .groupBy("city_code").agg(F.max_by("path", "written_at").alias("path"))
    )
    return sorted(r["path"] for r in latest.collect())


def load_city_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read written city files back into the staging schema, never inferring it."""
    if not paths:
        return spark.createDataFrame([], schemas.PRICE_STAGE)
    return spark.read.schema(schemas.PRICE_STAGE).options(**_READ_OPTIONS).csv(paths)
