"""Rate history as validity intervals (slowly changing dimension, type 2).

A history row is *live* when ``deleted_at`` is NULL and *open* when it is live
and ``until`` is NULL.  A *series* is (country, unit, reference_currency,
source); a *pair* is the series without its source.  Equality between staged
rows and history rows is plain: NULL equals nothing.

Only open rows take part in a merge.  Closed and deleted rows, which are the
bulk of a long history, pass through untouched without being joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.schemas import PAIR, SERIES
from price_ledger.sources.responses import latest_per

HISTORY_COLUMNS = [f.name for f in schemas.RATE_HISTORY.fields]
STAGE_COLUMNS = [f.name for f in schemas.RATE_STAGE.fields]
# A manually maintained source whose open versions a merge never closes.
DEFAULT_PROTECTED = ("Mesa manual",)
DEFAULT_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def now_literal(now) -> Column:
    """A timestamp literal for ``now`` (datetime, ISO string or Column)."""
    if isinstance(now, Column):
        return now
    if now is None:
        now = DEFAULT_NOW
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now)


def is_live() -> Column:
    return F.col("deleted_at").isNull()


def is_open() -> Column:
    return F.col("deleted_at").isNull() & F.col("until").isNull()


def current_rows(history: DataFrame) -> DataFrame:
    """The versions that currently hold: live and open, repeated rows kept."""
    return history.where(is_open()).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def stage_rates(conformed: DataFrame, run_id: str) -> DataFrame:
    """The current observation of each series in one run, in the staging schema."""
    run = conformed.where(F.col("run_id") == run_id)
    latest = latest_per(run, SERIES, ["source_date", "value", "fetched_at", "response_id"])
    return latest.select(*STAGE_COLUMNS)


def stage_all_runs(conformed: DataFrame) -> DataFrame:
    """Staged rows of every run at once: one row per (run_id, series)."""
    latest = latest_per(conformed, ["run_id", *SERIES], ["source_date", "value", "fetched_at", "response_id"])
    return latest.select("run_id", *STAGE_COLUMNS)


def daily_quotes(conformed: DataFrame) -> DataFrame:
    """One quote per series and quoted date: the last one fetched."""
    latest = latest_per(conformed, [*SERIES, "source_date"], ["value", "fetched_at", "response_id"])
    return latest.select(*SERIES, "source_date", "value", "fetched_at", "response_id")


# ---------------------------------------------------------------------------
# Joins of staged rows against open versions
# ---------------------------------------------------------------------------

def _open_side(history: DataFrame) -> DataFrame:
    return history.where(is_open()).select(
        *SERIES, F.col("value").alias("old_value"), F.col("since").alias("old_since")
    )


def changed_rates(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows whose series has an open version with another value."""
    return (
        staged.join(_open_side(history), SERIES, "inner")
        .where(F.col("value") != F.col("old_value"))
        .select(*SERIES, "source_date", "value", "old_value", "old_since")
    )


def new_series(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows whose series has no open version."""
    return staged.join(history.where(is_open()).select(*SERIES), SERIES, "left_anti").select(
        *STAGE_COLUMNS
    )


def _protected(protected_sources) -> Column:
    protected = list(protected_sources or ())
    return F.col("source").isNull() | F.col("source").isin(protected)


def close_versions(
    history: DataFrame,
    staged: DataFrame,
    *,
    close_scope: str = "pair",
    protected_sources=DEFAULT_PROTECTED,
    now=None,
) -> DataFrame:
    """Close the open versions superseded by changed staged rates.

    ``close_scope='pair'``: every open unprotected version of a pair with a
    change gets ``until`` = the earliest date among the pair's changes.
    ``close_scope='series'``: only the changed series is closed, at its date.
    """
    scope = PAIR if close_scope == "pair" else SERIES
    changes = (
        changed_rates(history, staged)
        .groupBy(*scope)
        .agg(F.min("source_date").alias("_until"))
        .withColumn("_changed", F.lit(True))
    )
    open_rows = history.where(is_open())
    rest = history.where(~is_open())
    hit = F.coalesce(F.col("_changed"), F.lit(False)) & ~_protected(protected_sources)
    closed = open_rows.join(changes, scope, "left").select(
        *[
            F.when(hit, F.col("_until")).otherwise(F.col("until")).alias("until") if c == "until"
            else F.when(hit, now_literal(now)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at" else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )
    return rest.select(*HISTORY_COLUMNS).unionByName(closed)


def _as_versions(staged: DataFrame) -> DataFrame:
    return staged.select(
        "value", "unit", "reference_currency", "country",
        F.col("source_date").alias("since"),
        F.lit(None).cast("date").alias("until"),
        "source",
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )


def open_versions(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Append an open version for each staged rate whose series has none open."""
    return history.select(*HISTORY_COLUMNS).unionByName(_as_versions(new_series(history, staged)))


def merge_rates(
    history: DataFrame,
    staged: DataFrame,
    *,
    close_scope: str = "pair",
    protected_sources=DEFAULT_PROTECTED,
    now=None,
) -> DataFrame:
    """Type-2 merge of one run's staged rates: close superseded versions, then open new ones."""
    closed = close_versions(
        history, staged, close_scope=close_scope, protected_sources=protected_sources, now=now
    )
    return open_versions(closed, staged)


# ---------------------------------------------------------------------------
# Backfill from all observations
# ---------------------------------------------------------------------------

def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def shift_in_order(
    df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column,
    direction: str, out: str,
) -> DataFrame:
    """Previous (``direction='prev'``) or next value of ``value`` per ``keys`` in ``order``.

    The ordering window is partitioned by ``keys`` *and* a coarse ``bucket``
    (for instance the fetch day), so that no single task sorts a whole hot
    series.  The first (last) row of a bucket takes the last (first) value of
    the nearest earlier (later) bucket from a per-bucket summary, which holds
    one row per key and bucket.
    """
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if direction == "prev":
        inner = F.lag(value).over(w)
        edge = F.lag(F.lit(1)).over(w).isNull()
        pick = F.max_by(value, F.struct(*order))
        neighbour = F.lag("_edge_value")
    else:
        inner = F.lead(value).over(w)
        edge = F.lead(F.lit(1)).over(w).isNull()
        pick = F.min_by(value, F.struct(*order))
        neighbour = F.lead("_edge_value")
    marked = df.withColumn("_bucket", bucket).withColumn("_inner", inner).withColumn("_edge", edge)
    summary = (
        marked.groupBy(*keys, "_bucket").agg(pick.alias("_edge_value"))
        .withColumn("_across", neighbour.over(Window.partitionBy(*keys).orderBy("_bucket")))
        .select(*keys, "_bucket", "_across")
    )
    joined = _join_null_safe(marked, summary, [*keys, "_bucket"])
    return joined.withColumn(
        out, F.when(F.col("_edge"), F.col("_across")).otherwise(F.col("_inner"))
    ).drop("_bucket", "_inner", "_edge", "_across")


def rate_history(conformed: DataFrame) -> DataFrame:
    """Backfill the whole history of validity intervals from all observations.

    Per series, in arrival order (fetched_at, response_id), a version starts at
    the first observation and wherever the value differs from the previous
    one; ``until`` is the next version's ``since``.
    """
    order = ["fetched_at", "response_id"]
    day = F.to_date("fetched_at")
    obs = conformed.select(*SERIES, *order, "value", "source_date")
    with_prev = shift_in_order(obs, SERIES, order, "value", day, "prev", "_prev")
    starts = with_prev.where(~F.col("value").eqNullSafe(F.col("_prev"))).select(
        *SERIES, *order, "value", F.col("source_date").alias("since")
    )
    versions = shift_in_order(starts, SERIES, order, "since", day, "next", "until")
    return versions.select(
        "value", "unit", "reference_currency", "country", "since", "until", "source"
    )


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

def history_validation(history: DataFrame) -> DataFrame:
    """Rows and series that break the interval rules."""
    live = history.where(is_live())
    no_null = None
    for c in SERIES:
        cond = F.col(c).isNotNull()
        no_null = cond if no_null is None else no_null & cond
    several = (
        live.where(F.col("until").isNull() & no_null)
        .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("several_open").alias("kind"), *SERIES,
                F.lit(None).cast("date").alias("since"), "n")
    )
    reversed_ = live.where(F.col("until") < F.col("since")).select(
        F.lit("until_before_since").alias("kind"), *SERIES, "since", F.lit(1).cast("bigint").alias("n")
    )
    nulls = live.where(~no_null).select(
        F.lit("null_series").alias("kind"), *SERIES, "since", F.lit(1).cast("bigint").alias("n")
    )
    return several.unionByName(reversed_).unionByName(nulls)
