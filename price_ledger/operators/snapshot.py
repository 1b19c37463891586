"""Soft-delete snapshot sync: tombstone what vanished, then insert what is missing.

A target table ``T`` keeps every version of its rows, with ``created_at``,
``updated_at`` and ``deleted_at``; a row is *live* while ``deleted_at`` is NULL.
A snapshot ``S`` is the current source extract.  The sync has two steps:

1. Within the scope, a live ``T`` row *vanishes* when no ``S`` row equals it on
   the key and the compared columns.  Every live row sharing the key of a
   vanished row is tombstoned (``deleted_at = updated_at = now``).
2. Each ``S`` row whose insert key no live row of step 1's result has, by plain
   equality, is appended with ``created_at = updated_at = now``.

Equality in step 1 is either null-safe (NULL equals NULL) or, when
``sentinels`` are given, plain equality after replacing NULL by a per-column
sentinel on both sides.  Tombstoned rows, the bulk of an old table, pass
through without being joined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_ledger.operators.history import now_literal

AUDIT = ["created_at", "updated_at", "deleted_at"]


@dataclass(frozen=True)
class SyncSpec:
    """What a sync compares.

    key:        columns identifying a row's entity (tombstoning is per key).
    compare:    attribute columns; a live row vanishes when no snapshot row
                equals it on key + compare.
    insert_key: columns of the "already live" test of step 2 (default: key).
    sentinels:  column -> value replacing NULL on both sides of the compare.
    scope:      column -> value that target rows must have to vanish
                (empty: all rows may vanish).
    """

    key: tuple[str, ...]
    compare: tuple[str, ...]
    insert_key: tuple[str, ...] | None = None
    sentinels: dict = field(default_factory=dict)
    scope: dict = field(default_factory=dict)

    @property
    def inserts_on(self) -> list[str]:
        return list(self.insert_key or self.key)

    def scope_predicate(self) -> Column:
        cond = F.lit(True)
        for column, value in self.scope.items():
            cond = cond & (F.col(column) == F.lit(value))
        return cond


def _live() -> Column:
    return F.col("deleted_at").isNull()


def _equal_on(columns, sentinels: dict, prefix: str = "_s_") -> Column:
    """Equality of each column with its ``prefix``-renamed twin."""
    cond = None
    for c in columns:
        left, right = F.col(c), F.col(f"{prefix}{c}")
        if c in sentinels:
            term = F.coalesce(left, F.lit(sentinels[c])) == F.coalesce(right, F.lit(sentinels[c]))
        else:
            term = left.eqNullSafe(right)
        cond = term if cond is None else cond & term
    return cond


def _renamed(df: DataFrame, columns, prefix: str = "_s_") -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


def in_scope(target: DataFrame, spec: SyncSpec, scope_rows: DataFrame | None = None) -> DataFrame:
    """Live target rows that may vanish: the spec's predicate and, when given,
    a semi-join on the columns of ``scope_rows`` (for instance finished cities)."""
    rows = target.where(_live())
    if spec.scope:
        rows = rows.where(spec.scope_predicate())
    if scope_rows is not None:
        # One run's scope (for prices: its finished cities) holds one row per
        # city; broadcast so that a hot city is not joined by one task.
        rows = rows.join(scope_rows, scope_rows.columns, "left_semi")
    return rows


def vanished(target: DataFrame, snapshot: DataFrame, spec: SyncSpec,
             scope_rows: DataFrame | None = None) -> DataFrame:
    """Live in-scope target rows that no snapshot row carries unchanged."""
    t = in_scope(target, spec, scope_rows)
    columns = [*spec.key, *spec.compare]
    s = _renamed(snapshot, columns)
    return t.join(s, _equal_on(columns, spec.sentinels), "left_anti").select(*target.columns)


def soft_delete(target: DataFrame, snapshot: DataFrame, spec: SyncSpec, now=None,
                scope_rows: DataFrame | None = None) -> DataFrame:
    """Step 1: tombstone every live row sharing the key of a vanished row."""
    keys = (
        vanished(target, snapshot, spec, scope_rows)
        .select(*spec.key).distinct().withColumn("_gone", F.lit(True))
    )
    stamp = now_literal(now)
    dead = target.where(~_live())
    live = target.where(_live()).join(keys, list(spec.key), "left")
    hit = F.coalesce(F.col("_gone"), F.lit(False))
    stamped = live.select(
        *[
            F.when(hit, stamp).otherwise(F.col(c)).alias(c) if c in ("updated_at", "deleted_at")
            else F.col(c)
            for c in target.columns
        ]
    )
    return dead.unionByName(stamped)


def unseen(target: DataFrame, snapshot: DataFrame, spec: SyncSpec) -> DataFrame:
    """Snapshot rows whose insert key no live target row has (plain equality)."""
    live = target.where(_live()).select(*spec.inserts_on)
    return snapshot.join(live, spec.inserts_on, "left_anti").select(*snapshot.columns)


def insert_missing(target: DataFrame, snapshot: DataFrame, spec: SyncSpec, now=None) -> DataFrame:
    """Step 2: append the unseen snapshot rows, stamped as created now."""
    stamp = now_literal(now)
    new = unseen(target, snapshot, spec).select(
        *[F.col(c) for c in snapshot.columns],
        stamp.alias("created_at"), stamp.alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )
    return target.unionByName(new.select(*target.columns))


def sync_snapshot(target: DataFrame, snapshot: DataFrame, spec: SyncSpec, now=None,
                  scope_rows: DataFrame | None = None) -> DataFrame:
    """Step 1 then step 2; no row is ever removed."""
    deleted = soft_delete(target, snapshot, spec, now, scope_rows)
    return insert_missing(deleted, snapshot, spec, now)


def snapshot_diff(target: DataFrame, snapshot: DataFrame, spec: SyncSpec,
                  scope_rows: DataFrame | None = None, price: str = "price") -> DataFrame:
    """Classify each key of in-scope live rows or snapshot rows.

    status: 'unchanged' (some live row equals the snapshot row on compare),
    'changed', 'gone' (live only) or 'new' (snapshot only).
    """
    key = list(spec.key)
    t = in_scope(target, spec, scope_rows)
    s = _renamed(snapshot, [*key, *spec.compare]).withColumn("_has", F.lit(True))
    joined = t.join(s, [F.col(k) == F.col(f"_s_{k}") for k in key], "left")
    eq = _equal_on(list(spec.compare), spec.sentinels)
    has = F.coalesce(F.col("_has"), F.lit(False))
    per_key = joined.groupBy(*key).agg(
        F.max(F.col(price)).alias("old_price"),
        F.max(F.col(f"_s_{price}")).alias("new_price"),
        F.max(has.cast("int")).alias("_has_s"),
        F.max(F.coalesce(eq & has, F.lit(False)).cast("int")).alias("_eq"),
    )
    existing = per_key.select(
        *key,
        F.when(F.col("_has_s") == 0, F.lit("gone"))
        .when(F.col("_eq") == 1, F.lit("unchanged"))
        .otherwise(F.lit("changed")).alias("status"),
        "old_price",
        F.when(F.col("_has_s") == 1, F.col("new_price")).alias("new_price"),
    )
    new = snapshot.join(in_scope(target, spec, scope_rows).select(*key), key, "left_anti").select(
        *key, F.lit("new").alias("status"), F.lit(None).cast("double").alias("old_price"),
        F.col(price).alias("new_price"),
    )
    return existing.unionByName(new)


def sync_runs(
    target: DataFrame,
    snapshots: DataFrame,
    scopes: DataFrame,
    spec: SyncSpec,
    run_time: Callable[[Column], Column],
    scope_on: str,
) -> DataFrame:
    """Apply :func:`sync_snapshot` for every run in ascending ``run_id`` order, at once.

    ``snapshots``: snapshot rows of all runs, with ``run_id``; at most one row
    per (run_id, key).  ``scopes``: (run_id, ``scope_on``) pairs whose live
    rows are in scope in that run (for prices: the finished cities).
    ``run_time``: builds a run's ``now`` from a run-id column.

    Per key, the table after an in-scope run holds at most the snapshot row of
    that run, so each run's effect on a key depends only on the key's previous
    in-scope run: a ``lag`` over the key's runs, whose window holds one row per
    run.  ``spec.key`` must contain ``scope_on`` and the spec's own scope
    predicate must hold for every snapshot row.
    """
    key = list(spec.key)
    compare = list(spec.compare)
    cols = target.columns
    data_cols = [c for c in cols if c not in AUDIT]
    live0 = in_scope(target, spec)
    keys = live0.select(*key).unionByName(snapshots.select(*key)).distinct()
    events = keys.join(scopes.select("run_id", scope_on), scope_on, "inner")
    snap = snapshots.select("run_id", *data_cols).withColumn("_has", F.lit(True))
    ev = events.join(snap, ["run_id", *key], "left").withColumn(
        "_has", F.coalesce(F.col("_has"), F.lit(False))
    )
    w = Window.partitionBy(*key).orderBy("run_id")
    ev = ev.withColumn("_first", F.row_number().over(w) == 1)
    ev = ev.withColumn("_prev_has", F.lag("_has").over(w))
    for c in compare:
        ev = ev.withColumn(f"_prev_{c}", F.lag(c).over(w))
    same_as_prev = None
    for c in compare:
        term = F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        same_as_prev = term if same_as_prev is None else same_as_prev & term

    # The first in-scope run compares with the rows live at the start.
    first = ev.where("_first").select(*key, *[F.col(c).alias(f"_s_{c}") for c in compare], "_has")
    start = live0.select(*key, *compare).join(first, key, "inner").groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n0"),
        F.max(
            (~F.col("_has") | ~_all_equal(compare, "_s_")).cast("int")
        ).alias("_mismatch0"),
    )
    ev = ev.join(start, key, "left")
    live_before = F.when(F.col("_first"), F.coalesce(F.col("_n0"), F.lit(0)) > 0).otherwise(
        F.col("_prev_has")
    )
    differs = F.when(
        F.col("_first"), F.coalesce(F.col("_mismatch0"), F.lit(0)) == 1
    ).otherwise(~F.col("_has") | ~same_as_prev)
    ev = ev.withColumn("_tomb", live_before & differs)
    ev = ev.withColumn("_ins", F.col("_has") & (~live_before | F.col("_tomb")))
    # Later runs, read from the last one back: a frame that only grows is kept up row by row,
    # while one that shrinks is computed anew for each row.
    later = Window.partitionBy(*key).orderBy(F.desc("run_id")).rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_next_tomb", F.min(F.when(F.col("_tomb"), F.col("run_id"))).over(later))
    ev = ev.withColumn("_now", run_time(F.col("run_id")))
    ev = ev.withColumn("_end", run_time(F.col("_next_tomb")))

    inserted = ev.where("_ins").select(
        *data_cols,
        F.col("_now").alias("created_at"),
        F.coalesce(F.col("_end"), F.col("_now")).alias("updated_at"),
        F.col("_end").alias("deleted_at"),
    )
    first_tomb = (
        ev.where("_tomb").groupBy(*key).agg(F.min("run_id").alias("_tomb_run"))
    )
    first_tomb = first_tomb.withColumn("_tomb_at", run_time(F.col("_tomb_run")))
    dead = target.where(~_live())
    live = target.where(_live())
    touched = live.join(first_tomb, key, "left").select(
        *[
            F.when(F.col("_tomb_at").isNotNull() & _scope_pred(spec), F.col("_tomb_at"))
            .otherwise(F.col(c)).alias(c) if c in ("updated_at", "deleted_at") else F.col(c)
            for c in cols
        ]
    )
    return dead.unionByName(touched).unionByName(inserted.select(*cols))


def _all_equal(compare, prefix) -> Column:
    cond = None
    for c in compare:
        term = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = term if cond is None else cond & term
    return cond


def _scope_pred(spec: SyncSpec) -> Column:
    return spec.scope_predicate()
