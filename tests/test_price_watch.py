"""Outliers, movers, summaries, product counts and fetch sessions against plain Python.

All rows are made up for the tests."""

import datetime as dt
import random
import re
import statistics
from collections import defaultdict

import pytest

from price_ledger.operators import price_watch, product_counts
from price_ledger.sources import versions
from tests.helpers import sorted_rows

DICE = random.Random(8)
START = dt.date(2024, 1, 1)
RUNS = [f"{START + dt.timedelta(d)}T06:20:00" for d in (0, 1, 2, 40, 91, 92, 200)]
#: run_id, city_code, category_code, name, price
ROWS = [
    (run, city, category, name, DICE.choice([0.0, 1.0, 1.2, 1.3, 2.0, 10.0]))
    for run in RUNS for city in ("01", "1", "02") for category in ("a", "") for name in ("x", "y", "é", "z")
    if DICE.random() < 0.8 and (run, city) != (RUNS[2], "01")
]


@pytest.fixture(scope="module")
def observations(spark):
    return spark.createDataFrame(ROWS, "run_id string, city_code string, category_code string, name string, price double")


def day(run):
    return dt.date.fromisoformat(run[:10])


def test_price_outliers(observations):
    expected = []
    for run, *product, price in ROWS:
        before = [p for r, *q, p in ROWS if q == product and p > 0 and 1 <= (day(run) - day(r)).days <= 90]
        if price > 0 and before:
            median = statistics.median(before)
            if not 0.8 <= price / median <= 1.25:
                expected.append((run, *product, price, len(before), median, price / median))
    assert expected and sorted_rows(price_watch.price_outliers(observations)) == sorted(expected, key=repr)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_movers(observations, k):
    prices = defaultdict(dict)
    for run, city, category, name, price in ROWS:
        if price > 0:
            prices[city, run][category, name] = price
    expected = []
    for city, run in prices:
        earlier = [r for c, r in prices if c == city and r < run]
        old = prices[city, max(earlier)] if earlier else {}
        changes = [
            (-abs(round((p - old[key]) / old[key], 6)), key[1], key[0], old[key], p, round((p - old[key]) / old[key], 6))
            for key, p in prices[city, run].items() if key in old and p != old[key]
        ]
        expected += [
            (run, city, n + 1, category, name, was, now, change)
            for n, (_, name, category, was, now, change) in enumerate(sorted(changes)[:k])
        ]
    found = price_watch.top_movers(observations, k)
    assert expected and sorted_rows(found) == sorted(expected, key=repr)
    # Every task keeps its own largest changes before a city's rows meet.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit \[run_id[^\n]*Partial", plan)


def test_price_summary(observations):
    groups = defaultdict(list)
    for run, city, category, _, price in ROWS:
        for key in (("city_category", city, category), ("city", city, None), ("category", None, category),
                    ("run", None, None)):
            groups[run, *key].append(price)
    found = {tuple(r[:4]): r[4:] for r in price_watch.price_summary(observations).collect()}
    assert set(found) == set(groups)
    for key, prices in groups.items():
        assert found[key] == (len(prices), pytest.approx(statistics.mean(prices)), statistics.median(prices))


def test_product_counts_come_from_stored_summaries(spark, observations):
    root = versions.new_area(spark, "products")
    assert product_counts.products_offered(spark, root).count() == 0
    for run in (RUNS[:3], RUNS[3:], RUNS[3:4]):  # one run is stored twice
        product_counts.store_summaries(observations.where(observations.run_id.isin(run)), root)
    for first, last in ((None, None), (RUNS[1], RUNS[3]), (RUNS[6], None)):
        expected = defaultdict(lambda: (set(), set()))
        for run, city, *product, _ in ROWS:
            if (first or "") <= run <= (last or "~"):
                expected[city][0].add(run)
                expected[city][1].add(tuple(product))
        found = product_counts.products_offered(spark, root, first, last)
        assert sorted_rows(found) == sorted(((c, len(r), float(len(p))) for c, (r, p) in expected.items()), key=repr)


def test_product_counts_of_many_products(spark):
    rows = spark.range(60_000).selectExpr(
        "if(id < 40000, 'r1', 'r2') as run_id", "'01' as city_code", "'c' as category_code",
        "cast(id % 50000 as string) as name",
    )
    root = versions.new_area(spark, "products")
    product_counts.store_summaries(rows, root)
    (found,) = product_counts.products_offered(spark, root).collect()
    assert found.n_runs == 2 and abs(found.n_products - 50_000) < 2500
