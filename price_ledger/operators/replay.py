"""Replaying many rate runs onto a history in one distributed job.

Merging run after run is a recurrence: whether a run's quote closes its pair
depends on which versions earlier runs left open, and a change closes every
source of the pair.  It cannot be written as a fixed number of window passes,
so it runs as a per-pair state machine in ``applyInPandas``.

Only what can change enters a group: the pair's *open* versions and its staged
rows, one per (run, series).  Closed and deleted versions pass through on the
JVM.  A group therefore holds at most (runs x sources of one pair) rows,
bounded by the calendar and not by the volume of polls, which the staging
aggregation has already reduced map-side.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from price_ledger import schemas
from price_ledger.operators.history import (
    DEFAULT_PROTECTED,
    HISTORY_COLUMNS,
    _as_versions,
    is_open,
)
from price_ledger.schemas import PAIR


def rate_run_time(run_id: Column, clock: str = "22:22:00") -> Column:
    """The instant of a rate run: its date (``fx-YYYY-MM-DD``) at ``clock`` UTC."""
    return F.to_timestamp(
        F.concat(F.substring(run_id, 4, 10), F.lit(f"T{clock}Z")), "yyyy-MM-dd'T'HH:mm:ssX"
    )


#: Stands for NaN within a group: pandas doesn't keep it apart from NULL.
_NAN = "NaN"


def _state_machine(protected: frozenset, close_scope: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype(object).where(pd.notna(pdf), None)
        rows: list[dict] = []
        by_run: dict[str, list[dict]] = {}
        for r in pdf.to_dict("records"):
            if r["is_nan"]:  # as in SQL, NaN is a value and equals itself
                r["value"] = _NAN
            if r["kind"] == "h":
                rows.append(r)
            else:
                by_run.setdefault(r["run_id"], []).append(r)
        open_rows = list(rows)

        def is_open_row(r):
            return r["until"] is None and r["deleted_at"] is None

        def closable(r):
            return r["source"] is not None and r["source"] not in protected

        for run_id in sorted(by_run):
            batch = by_run[run_id]
            now = batch[0]["now"]
            changes = []
            for s in batch:
                if s["source"] is None or s["value"] is None:
                    continue
                for r in open_rows:
                    if r["source"] == s["source"] and r["value"] is not None and r["value"] != s["value"]:
                        changes.append(s)
            if changes:
                if close_scope == "pair":
                    dates = [c["since"] for c in changes if c["since"] is not None]
                    until = min(dates) if dates else None
                    for r in open_rows:
                        if closable(r):
                            r["until"] = until
                            r["updated_at"] = now
                else:
                    for source in {c["source"] for c in changes}:
                        dates = [c["since"] for c in changes if c["source"] == source and c["since"] is not None]
                        until = min(dates) if dates else None
                        for r in open_rows:
                            if r["source"] == source and closable(r):
                                r["until"] = until
                                r["updated_at"] = now
            open_rows = [r for r in open_rows if is_open_row(r)]
            still_open = {r["source"] for r in open_rows if r["source"] is not None}
            for s in batch:
                if s["source"] is None or s["source"] not in still_open:
                    opened = {**s, "until": None, "updated_at": None, "deleted_at": None}
                    rows.append(opened)
                    open_rows.append(opened)
        for r in rows:
            r["is_nan"] = r["value"] == _NAN
            r["value"] = None if r["is_nan"] else r["value"]
        return pd.DataFrame(rows, columns=[*HISTORY_COLUMNS, "is_nan"])

    return run


def catch_up(
    history: DataFrame,
    staged_runs: DataFrame,
    *,
    run_time: Callable[[Column], Column] | None = None,
    close_scope: str = "pair",
    protected_sources=DEFAULT_PROTECTED,
) -> DataFrame:
    """Apply ``merge_rates`` for every run of ``staged_runs`` in ascending run_id order.

    ``staged_runs``: one staged row per (run_id, series).  ``run_time``: builds
    the ``now`` of a run from its run-id column (default: the run's date at
    22:22:00 UTC).
    """
    run_time = run_time or rate_run_time
    full_pair = None
    for c in PAIR:
        cond = F.col(c).isNotNull()
        full_pair = cond if full_pair is None else full_pair & cond
    history = history.select(*HISTORY_COLUMNS)
    settled = history.where(~is_open() | ~full_pair)
    open_rows = history.where(is_open() & full_pair).select(
        *HISTORY_COLUMNS, F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("timestamp").alias("now"), F.lit("h").alias("kind"),
    )
    staged = staged_runs.withColumn("now", run_time(F.col("run_id")))
    matchable = staged.where(full_pair)
    # A staged row with a NULL pair column matches nothing: it opens a version every run.
    unmatchable = _as_versions(staged.where(~full_pair))
    staged_rows = matchable.select(
        "value", "unit", "reference_currency", "country",
        F.col("source_date").alias("since"), F.lit(None).cast("date").alias("until"),
        "source", F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        "run_id", "now", F.lit("s").alias("kind"),
    )
    replayed = (
        open_rows.unionByName(staged_rows)
        .withColumn("is_nan", F.coalesce(F.isnan("value"), F.lit(False)))
        .groupBy(*PAIR)
        .applyInPandas(
            _state_machine(frozenset(protected_sources or ()), close_scope),
            StructType([*schemas.RATE_HISTORY.fields, StructField("is_nan", BooleanType())]),
        )
        .withColumn("value", F.when(F.col("is_nan"), float("nan")).otherwise(F.col("value")))
        .drop("is_nan")
    )
    return settled.unionByName(replayed).unionByName(unmatchable)
