"""Landed responses: scanning, usability and the response that counts per page.

A response is *counted* when its status is exactly 200 and it has a body.  A
response may have landed more than once; such rows are exact copies that share
``response_id``.  Extraction jobs never de-duplicate whole bodies (that would
shuffle every body); they parse each landed row and let their final keyed
aggregation, whose key always includes ``response_id``, absorb the copies.

Jobs that return the bodies themselves find the surplus rows from narrow columns
and the rows' places in their files, and then leave those rows out of the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.sources.staging import IN_PLAN, Stage

RESPONSE_COLUMNS = [f.name for f in schemas.RESPONSES.fields]


def is_counted() -> Column:
    return (F.col("status") == 200) & F.col("body").isNotNull()


def counted(responses: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Counted responses, optionally of some feeds (filters reach the Parquet scan)."""
    out = responses.where(is_counted())
    if feeds is not None:
        out = out.where(F.col("feed").isin(feeds))
    return out


def unusable_reason() -> Column:
    return (
        F.when(F.col("status").isNull(), F.lit("status missing"))
        .when(F.col("status") != 200, F.format_string("http status %d", F.col("status")))
        .when(F.col("body").isNull(), F.lit("empty body"))
    )


def require_usable(responses: DataFrame) -> None:
    """Fail if a response has a bad status or no body, naming one of them."""
    bad = responses.where(unusable_reason().isNotNull()).select("response_id", "url", unusable_reason().alias("reason"))
    for r in bad.take(1):
        raise ValueError(f"response {r.response_id} of {r.url} is unusable: {r.reason}")


def _best_rows(responses: DataFrame, keys: list[str], compared: Column, stage: Stage) -> DataFrame:
    """The counted responses that are the latest of the ``compared`` ones with their ``keys``.

    Only keys, times and row places are shuffled.  The surplus rows are few; staged, their
    size is known, and Spark sends them to the scan if they are small enough.  Rows that come
    from no file have no place and are aggregated whole.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        placed = responses.select(*RESPONSE_COLUMNS, *place)
    except AnalysisException:
        return latest_per(counted(responses), keys).select(*RESPONSE_COLUMNS)
    order = F.struct("fetched_at", F.col("response_id").alias("_id"), "_file", "_row")
    rows = placed.where(compared).select(*[F.col(k).alias(f"_key_{k}") for k in keys], order.alias("_order"))
    own = [f"_key_{k}" for k in keys]
    best = rows.groupBy(*own).agg(F.max("_order").alias("_best"), F.count("*").alias("_n")).where("_n > 1")
    best = best.select(*[F.col(k).alias(f"{k}_best") for k in own], "_best")
    same = F.lit(True)
    for k in own:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_best"))
    surplus = rows.join(best, same & (F.col("_order") < F.col("_best"))).select("_order._file", "_order._row")
    kept = placed.where(is_counted()).join(stage(surplus, "surplus_rows"), ["_file", "_row"], "left_anti")
    return kept.select(*RESPONSE_COLUMNS)


def scan_responses(responses: DataFrame, stage: Stage = IN_PLAN) -> DataFrame:
    """One row per response_id that is counted, all columns unchanged."""
    # Copies are equal, so their bodies need not be read to compare them.
    return _best_rows(responses, ["response_id"], F.col("status") == 200, stage)


def latest_per(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the latest ``fetched_at``, then
    the larger ``response_id``.

    Written as a ``max_by`` aggregation rather than a ranking window so that the
    shuffle carries one partial winner per key and map task: a page fetched very
    often, or a response copied many times, never lands whole in one task.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_w"))
        .select(*keys, *[F.col("_w")[c].alias(c) for c in columns])
    )


def latest_responses(responses: DataFrame, stage: Stage = IN_PLAN) -> DataFrame:
    """The counted response that counts for each page (run, feed, city, category)."""
    return _best_rows(responses, schemas.PAGE_KEY, is_counted(), stage)
