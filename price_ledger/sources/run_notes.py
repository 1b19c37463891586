"""Which runs each version of a published table holds.

A note per version lists its runs, one a line.  Replays start from the newest version that holds
no run from the one they begin with, so earlier runs are neither read nor merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from price_ledger.sources import versions


def _note(area: str, version: int) -> str:
    return f"{area.rstrip('/')}/merged_until/{version}.txt"


def merged_runs(spark: SparkSession, area: str, version: int | None) -> set[str]:
    """The runs merged into a version of the table whose notes are under ``area``."""
    if version is None or not versions.exists(spark, _note(area, version)):
        return set()
    return {r[0] for r in spark.read.text(_note(area, version)).collect()}


def newest(spark: SparkSession, root: str) -> int | None:
    return max(versions.complete_versions(spark, root), default=None)


def _first_note(area: str, version: int) -> str:
    return f"{area.rstrip('/')}/merged_from/{version}.txt"


def publish_with_runs(table: DataFrame, root: str, area: str, runs: set[str], version: int | None = None,
                      merged_from: str | None = None) -> int:
    """Publish ``table`` with a note of all runs in it; return the version.

    ``merged_from``: the first run that was merged again for it, because more of it had landed.
    The notes come first: they count only once their version is complete.
    """
    spark = table.sparkSession
    if version is None:
        version = max(versions.all_versions(spark, root), default=0) + 1
    versions.write_text(spark, _note(area, version), "\n".join(sorted(runs)))
    if merged_from is not None:
        versions.write_text(spark, _first_note(area, version), merged_from)
    return versions.publish(table, root, version)


def last_before(spark: SparkSession, root: str, area: str, run: str) -> tuple[int | None, set[str]]:
    """The newest complete version that holds runs before ``run`` only, and these runs.

    A version is out of date from the first run on that a newer one merged again.
    """
    for version in reversed(versions.complete_versions(spark, root)):
        held = merged_runs(spark, area, version)
        if held and max(held) < run:
            return version, held
        if versions.exists(spark, _first_note(area, version)):
            run = min(run, spark.read.text(_first_note(area, version)).first()[0])
    return None, set()
