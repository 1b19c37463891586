"""Counts of landing responses: the same from one batch, from many and across restarts.

All responses are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from price_ledger.sources import versions
from price_ledger.streaming.landing_counts import landing_counts
from tests.helpers import responses, sorted_rows, ts

DICE = random.Random(3)
RUNS = {"fx-2024-03-01": ts(1, 22, 22), "2024-03-01T06:20:00": ts(1, 6, 20), "by hand": None}
ROWS = [
    (i, DICE.choice(list(RUNS)), DICE.choice(["COL", "col", "price_list"]), None, None, DICE.choice([200, 500]),
     DICE.choice([None, "x"]), ts(2, DICE.choice([0, 6, 22]), DICE.choice([0, 9, 10, 19, 20, 21, 22, 23])))
    for i in range(60)
]
ROWS += [  # exactly a day after the run was due, and a second more
    (100, "fx-2024-03-01", "COL", None, None, 200, "x", ts(2, 22, 22)),
    (101, "fx-2024-03-01", "COL", None, None, 200, "x", ts(2, 22, 22) + dt.timedelta(seconds=1)),
]
DICE.shuffle(ROWS)
ROWS += ROWS[:20]  # copies that arrive far apart


def expected():
    landed, late = Counter(), Counter()
    for _, run, feed, *_, at in set(ROWS):
        key = feed, int(at.timestamp()) // 600 * 600
        landed[key] += 1
        late[key] += RUNS[run] is not None and at > RUNS[run] + dt.timedelta(days=1)
    return sorted(((*key, n, late[key]) for key, n in landed.items()), key=repr)


def found(counts):
    return sorted_rows(counts.withColumn("window_start", F.unix_seconds("window_start")))


@pytest.mark.parametrize("size", [len(ROWS), 30])
def test_batches_and_restarts(spark, size):
    folder, area = versions.new_area(spark, "landed"), versions.new_area(spark, "counts")
    for i in range(0, len(ROWS), size):
        responses(spark, ROWS[i : i + size]).coalesce(2).write.mode("append").parquet(folder)
        counts = landing_counts(spark, folder, area, max_files_per_trigger=1 if size < len(ROWS) else None)
    assert found(counts) == expected()
    assert found(landing_counts(spark, folder, area)) == expected()


def test_nothing_landed(spark):
    folder = versions.new_area(spark, "landed")
    responses(spark, []).write.parquet(folder)
    assert landing_counts(spark, folder, versions.new_area(spark, "counts")).count() == 0
