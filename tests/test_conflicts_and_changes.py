"""Overlapping rate intervals and changes between table versions, against plain Python.

All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from price_ledger import schemas
from price_ledger.operators import rate_conflicts
from price_ledger.plans import queries as Q
from price_ledger.sources import changes, versions
from price_ledger.sources.tables import read_table
from tests.helpers import history, sorted_rows, ts


def random_history(seed, n):
    dice = random.Random(seed)
    rows = []
    for _ in range(n):
        since = dice.choice([None, *[dt.date(2023, 12, 1) + dt.timedelta(dice.randint(0, 400)) for _ in range(9)]])
        length = dice.choice([None, -3, 0, 1, 2, 30, 200])
        until = None if length is None or since is None else since + dt.timedelta(length)
        rows.append((
            dice.choice([None, 1.5, 2.0]), dice.choice(["MXN", "MXN", None]), "USD", "MEX", since, until,
            dice.choice(["a", "b", None]), None, dice.choice([None, None, None, ts(1)]),
        ))
    return rows + rows[: n // 5]


def brute_conflicts(rows):
    far = dt.date(9999, 1, 1)
    held = [
        (country, unit, ref, source, value, since, until)
        for value, unit, ref, country, since, until, source, _, deleted in rows
        if deleted is None and None not in (country, unit, ref, source, since) and (until or far) > since
    ]
    held.sort(key=lambda r: (*r[:4], r[5], r[6] or far, r[4] is not None, r[4] or 0))
    return sorted(
        ((*a, *b[4:]) for i, a in enumerate(held) for b in held[i + 1 :] if a[:4] == b[:4] and b[5] < (a[6] or far)),
        key=repr,
    )


@pytest.mark.parametrize("period", [1, 64])
def test_interval_conflicts(spark, monkeypatch, period):
    monkeypatch.setattr(rate_conflicts, "PERIOD", period)
    rows = random_history(period, 200)
    found = rate_conflicts.interval_conflicts(history(spark, rows))
    expected = brute_conflicts(rows)
    # country, unit, reference_currency, source, value, since, until, other value, since, until
    order = ["country", "unit", "reference_currency", "source", "value", "since", "until",
             "other_value", "other_since", "other_until"]
    assert len(expected) > 50 and sorted_rows(found, order) == expected


def test_no_interval_conflicts(spark):
    touching = [(1.0, "MXN", "USD", "MEX", dt.date(2024, 1, d), dt.date(2024, 1, d + 1), "a", None, None)
                for d in range(1, 9)]
    assert rate_conflicts.interval_conflicts(history(spark, touching)).count() == 0
    assert rate_conflicts.interval_conflicts(history(spark, [])).count() == 0


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_changes_lead_from_one_version_to_the_other(spark):
    old, new = (history(spark, random_history(seed, 60)) for seed in (1, 2))
    new = new.union(old.limit(20))
    found = changes.row_changes(old, new)
    before, after = counted(old), counted(new)
    expected = {("added", n, *row) for row, n in (after - before).items()}
    expected |= {("removed", n, *row) for row, n in (before - after).items()}
    assert set(map(tuple, found.collect())) == expected
    assert counted(changes.apply_changes(old, found)) == after
    back = {("removed" if r[0] == "added" else "added", *r[1:]) for r in expected}
    assert set(map(tuple, changes.row_changes(new, old).collect())) == back
    assert changes.row_changes(new, new).count() == 0
    with pytest.raises(PySparkException, match="lacks"):
        changes.apply_changes(new, found).collect()


def test_versions_compared_by_default(spark):
    root = f"{versions.new_area(spark, 'changes')}/t"
    with pytest.raises(FileNotFoundError):
        changes.version_changes(spark, root, schemas.RATE_HISTORY)
    rows = random_history(3, 20)
    versions.publish(history(spark, rows), root)
    first = changes.version_changes(spark, root, schemas.RATE_HISTORY)
    assert {r.change for r in first.collect()} == {"added"}
    versions.publish(history(spark, rows[1:]), root)
    second = changes.version_changes(spark, root, schemas.RATE_HISTORY).collect()
    assert [(r.change, r.n, *r[2:]) for r in second] == [("removed", 1, *rows[0])]


def test_changes_of_a_price_sync(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    found = Q.version_changes(spark, base)
    synced = changes.apply_changes(read_table(spark, base, "price_live"), found)
    assert found.count() and counted(synced) == counted(Q.sync_snapshot(spark, base))
