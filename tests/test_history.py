"""Rate history: the merge rules, the replay of many runs and the backfill.

Histories and staged rows are made up for the tests.  A version is written
``source value [since, until)`` with days of March 2024.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import history as H
from price_ledger.operators.replay import catch_up
from tests.helpers import history, sorted_rows



def D(day):
    return dt.date(2024, 3, day)


NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEL = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def h(source, value, since, until=None, unit="XXX", deleted=None, updated=None):
    return (value, unit, "USD", "ZZ", D(since) if since else None, D(until) if until else None,
            source, updated, deleted)


def staged(spark, rows):
    return spark.createDataFrame(
        [(D(day) if day else None, value, unit, "USD", source, "ZZ") for source, value, day, unit in rows],
        schemas.RATE_STAGE,
    )


def versions(df):
    return sorted((
        (r.source, r.value, r.since.day if r.since else None, r.until.day if r.until else None,
         r.updated_at is not None, r.deleted_at is not None)
        for r in df.collect()
    ), key=repr)


def merge(spark, before, stage, **kw):
    return versions(H.merge_rates(history(spark, before), staged(spark, stage), now=NOW, **kw))


def test_r1_new_series_inserts_without_closing(spark):
    assert merge(spark, [h("B", 9.0, 1)], [("A", 10.0, 5, "XXX")]) == [
        ("A", 10.0, 5, None, False, False), ("B", 9.0, 1, None, False, False)]


def test_r2_same_value_is_a_no_op(spark):
    assert merge(spark, [h("A", 10.0, 1)], [("A", 10.0, 5, "XXX")]) == [("A", 10.0, 1, None, False, False)]


def test_r3_change_closes_and_opens(spark):
    assert merge(spark, [h("A", 10.0, 1)], [("A", 11.0, 5, "XXX")]) == [
        ("A", 10.0, 1, 5, True, False), ("A", 11.0, 5, None, False, False)]


def test_r4_change_closes_whole_pair_unless_series_scope(spark):
    before = [h("A", 10.0, 1), h("B", 9.0, 1)]
    assert merge(spark, before, [("A", 11.0, 5, "XXX")]) == [
        ("A", 10.0, 1, 5, True, False), ("A", 11.0, 5, None, False, False), ("B", 9.0, 1, 5, True, False)]
    assert merge(spark, before, [("A", 11.0, 5, "XXX")], close_scope="series") == [
        ("A", 10.0, 1, 5, True, False), ("A", 11.0, 5, None, False, False), ("B", 9.0, 1, None, False, False)]


def test_r5_protected_and_null_sources_stay_open(spark):
    before = [h("A", 10.0, 1), h("Mesa manual", 8.0, 1), h(None, 7.0, 1)]
    assert merge(spark, before, [("A", 11.0, 5, "XXX")]) == sorted([
        ("A", 10.0, 1, 5, True, False), ("A", 11.0, 5, None, False, False),
        ("Mesa manual", 8.0, 1, None, False, False), (None, 7.0, 1, None, False, False)], key=repr)


def test_r6_older_date_gives_reversed_interval(spark):
    assert merge(spark, [h("A", 10.0, 5)], [("A", 11.0, 3, "XXX")]) == [
        ("A", 10.0, 5, 3, True, False), ("A", 11.0, 3, None, False, False)]


def test_r7_null_value_changes_nothing(spark):
    assert merge(spark, [h("A", 10.0, 1)], [("A", None, 5, "XXX")]) == [("A", 10.0, 1, None, False, False)]


def test_r8_null_date_moves_updated_at_only(spark):
    assert merge(spark, [h("A", 10.0, 1)], [("A", 11.0, None, "XXX")]) == [("A", 10.0, 1, None, True, False)]


def test_r9_null_series_column_inserts_every_time(spark):
    before = [h("A", 10.0, 1, unit=None)]
    stage = [("A", 10.0, 1, None)]
    once = H.merge_rates(history(spark, before), staged(spark, stage), now=NOW)
    assert once.where(F.col("until").isNull()).count() == 2


def test_r10_deleted_rows_are_ignored(spark):
    assert merge(spark, [h("A", 10.0, 1, deleted=DEL)], [("A", 10.0, 5, "XXX")]) == [
        ("A", 10.0, 1, None, False, True), ("A", 10.0, 5, None, False, False)]


def test_merge_is_idempotent(spark):
    hist = history(spark, [h("A", 10.0, 1), h("B", 9.0, 1)])
    stage = staged(spark, [("A", 11.0, 5, "XXX"), ("C", 3.0, 5, "XXX")])
    once = H.merge_rates(hist, stage, now=NOW)
    twice = H.merge_rates(once, stage, now=NOW)
    assert sorted_rows(once) == sorted_rows(twice)


def test_changed_and_new_series(spark):
    hist = history(spark, [h("A", 10.0, 1), h("A", 12.0, 2), h("B", 9.0, 1, deleted=DEL)])
    stage = staged(spark, [("A", 11.0, 5, "XXX"), ("B", 9.0, 5, "XXX")])
    changed = sorted((r.old_value, r.value) for r in H.changed_rates(hist, stage).collect())
    assert changed == [(10.0, 11.0), (12.0, 11.0)]
    assert [r.source for r in H.new_series(hist, stage).collect()] == ["B"]


def _random_runs(seed, n_runs=12):
    rnd = random.Random(seed)
    runs = []
    for i in range(n_runs):
        run = f"fx-2024-03-{i + 1:02d}"
        for source in ("A", "B", "Mesa manual"):
            if rnd.random() < 0.7:
                runs.append((run, D(rnd.randint(1, 28)), float(rnd.choice([1, 2, 3])), "XXX", "USD", source, "ZZ"))
    return runs


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("scope", ["pair", "series"])
def test_catch_up_equals_run_by_run_merge(spark, seed, scope):
    start = history(spark, [h("A", 2.0, 1), h("B", 1.0, 1), h("Mesa manual", 5.0, 1), h("A", 9.0, 1, until=2)])
    rows = _random_runs(seed)
    staged_runs = spark.createDataFrame(rows, "run_id string, " + schemas.RATE_STAGE.simpleString()[7:-1].replace(":", " "))
    replayed = catch_up(start, staged_runs, close_scope=scope)
    expected = start
    for run in sorted({r[0] for r in rows}):
        day = int(run[-2:])
        now = dt.datetime(2024, 3, day, 22, 22, tzinfo=dt.timezone.utc)
        stage = staged_runs.where(F.col("run_id") == run).drop("run_id")
        expected = spark.createDataFrame(
            H.merge_rates(expected, stage, now=now, close_scope=scope).collect(), schemas.RATE_HISTORY
        )
    assert sorted_rows(replayed) == sorted_rows(expected)


def brute_history(obs):
    """Versions by walking each series in arrival order."""
    out = []
    series = {}
    for o in sorted(obs, key=lambda o: (o["fetched_at"], o["response_id"])):
        series.setdefault((o["country"], o["unit"], o["reference_currency"], o["source"]), []).append(o)
    for key, seq in series.items():
        starts = [o for i, o in enumerate(seq) if i == 0 or o["value"] != seq[i - 1]["value"]]
        for i, o in enumerate(starts):
            until = starts[i + 1]["source_date"] if i + 1 < len(starts) else None
            out.append((o["value"], key[1], key[2], key[0], o["source_date"], until, key[3]))
    return sorted(out, key=repr)


def test_rate_history_matches_brute_force_across_day_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        rows.append(dict(
            response_id=i, run_id="fx-x", feed="F", fetched_at=at,
            source_date=(at - dt.timedelta(days=rnd.randint(0, 3))).date(),
            value=float(rnd.choice([1, 2])), unit="U", reference_currency="USD",
            source=rnd.choice(["S1", "S2", None]), country="ZZ",
        ))
    df = spark.createDataFrame([tuple(r[c] for c in schemas.RATE_OBS.names) for r in rows], schemas.RATE_OBS)
    assert sorted_rows(H.rate_history(df)) == brute_history(rows)


def test_history_validation_kinds(spark):
    hist = history(spark, [h("A", 1.0, 1), h("A", 2.0, 2), h("B", 1.0, 5, until=3), h(None, 1.0, 1),
                           h("C", 1.0, 1, deleted=DEL), h("C", 1.0, 1, deleted=DEL)])
    kinds = sorted((r.kind, r.source, r.n) for r in H.history_validation(hist).collect())
    assert kinds == [("null_series", None, 1), ("several_open", "A", 2), ("until_before_since", "B", 1)]


def test_price_history_matches_brute_force(spark):
    from price_ledger.operators.price_history import price_history

    rnd = random.Random(11)
    runs = [f"2024-{m:02d}-{d:02d}T06:20:00" for m in range(1, 7) for d in (3, 17)]
    rows = []
    for run in runs:
        for name in ("a", "b", "c"):
            if rnd.random() < 0.75:
                rows.append(("MEX", "0901", "Norte", "010", "Arroz", name, float(rnd.choice([1, 2])), run))
    df = spark.createDataFrame(rows, "country string, city_code string, city string, category_code string, "
                                     "category string, name string, price double, run_id string")
    expected = []
    for name in ("a", "b", "c"):
        seq = sorted((r for r in rows if r[5] == name), key=lambda r: r[7])
        starts = [r for i, r in enumerate(seq) if i == 0 or r[6] != seq[i - 1][6]]
        for i, r in enumerate(starts):
            since = dt.date.fromisoformat(r[7][:10])
            until = dt.date.fromisoformat(starts[i + 1][7][:10]) if i + 1 < len(starts) else None
            expected.append((*r[:7], since, until))
    assert sorted_rows(price_history(df)) == sorted(expected, key=repr)


def test_replay_closes_an_open_nan_as_the_merge_does(spark):
    start = history(spark, [h("a", float("nan"), 1), h("b", None, 1), h("c", 2.0, 1)])
    staged = spark.createDataFrame(
        [(D(5), 3.0, "XXX", "USD", s, "ZZ") for s in "ab"], schemas.RATE_STAGE
    )
    merged = H.merge_rates(start, staged, now=dt.datetime(2024, 3, 5, 22, 22, tzinfo=dt.timezone.utc))
    replayed = catch_up(start, staged.withColumn("run_id", F.lit("fx-2024-03-05")))
    assert repr(sorted_rows(replayed)) == repr(sorted_rows(merged))
    assert {r.until for r in replayed.where(F.isnan("value")).collect()} == {D(5)}
