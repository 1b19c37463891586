"""Price comparisons and dollar prices against plain Python, on made-up observations."""

import datetime as dt
import math
import random

import pytest
from helpers import UTC, feeds, history

from price_ledger.operators import price_levels, rate_use
from price_ledger.plans import queries as Q

OBSERVED = (
    "country string, city_code string, city string, category_code string, category string, "
    "name string, price double, run_id string"
)
RUNS = [f"2024-03-0{d}T06:20:00" for d in (1, 4, 8)]


@pytest.fixture(scope="module")
def prices():
    random.seed(3)
    found = {
        (run, city, "010", f"P{p}"): round(random.uniform(5, 50), 2)
        for run in RUNS for city in ("01", "1", "02") for p in range(8) if random.random() < 0.6
    }
    found[RUNS[1], "09", "010", "only here"] = 3.0
    found[RUNS[2], "09", "010", "another"] = 4.0
    found[RUNS[2], "01", "010", "free"] = 0.0
    return found


@pytest.fixture(scope="module")
def observed(spark, prices):
    rows = [("MEX", city, "Norte", cat, "Arroz", name, price, run) for (run, city, cat, name), price in prices.items()]
    return spark.createDataFrame(rows, OBSERVED)


def mean(values):
    return math.exp(sum(map(math.log, values)) / len(values))


def test_city_price_levels(observed, prices):
    got = {(r.run_id, r.city_code): (r.n_shared, r.price_level) for r in price_levels.city_price_levels(observed).collect()}
    expected = {}
    for run, city in {(k[0], k[1]) for k, p in prices.items() if p > 0}:
        ratios = []
        for (r, c, *product), p in prices.items():
            others = [q for (r2, c2, *product2), q in prices.items() if r2 == run and product2 == product and q > 0]
            if (r, c) == (run, city) and len(others) > 1:
                ratios.append(p / mean(others))
        expected[run, city] = (len(ratios), pytest.approx(100 * mean(ratios)) if ratios else None)
    assert got == expected
    assert got[RUNS[1], "09"] == (0, None)


def test_price_index(observed, prices):
    got = {(r.city_code, r.run_id): tuple(r)[2:] for r in price_levels.price_index(observed).collect()}
    expected = {}
    for city in {k[1] for k in prices}:
        level, before = 100.0, {}
        for run in RUNS:
            now = {k[2:]: p for k, p in prices.items() if k[:2] == (run, city) and p > 0}
            if not now:
                continue
            ratios = [now[k] / before[k] for k in now.keys() & before.keys()]
            link = mean(ratios) if ratios else None
            level *= link or 1
            expected[city, run] = (len(ratios), pytest.approx(link) if link else None, pytest.approx(level))
            before = now
    assert got == expected


def test_unit_prices(spark):
    sizes = {
        "Arroz bolsa 500 g": ("kg", 0.5), "Refresco 6 x 330 ml": ("l", 1.98), "Leche 1.5 LT": ("l", 1.5),
        "Jabón 3X2 Pzas": ("pza", 6.0), "Huevo 12piezas": ("pza", 12.0), "Pan 0 g": (None, None),
        "Queso": (None, None), "A4 kg": (None, None), "Sal 1,5 kg": (None, None), "Uva 2 kgs y 3 kg": ("kg", 3.0),
        "Té 25 gramos": (None, None),
    }
    rows = [("MEX", "01", "Norte", "010", "Todo", name, 10.0, RUNS[0]) for name in sizes]
    got = {r.name: r for r in price_levels.unit_prices(spark.createDataFrame(rows, OBSERVED)).collect()}
    for name, (unit, amount) in sizes.items():
        assert (got[name].base_unit, got[name].amount) == (unit, amount and pytest.approx(amount)), name
        assert got[name].unit_price == (amount and pytest.approx(10 / amount))


def test_prices_usd_takes_the_latest_known_rate(spark, observed, prices):
    day = lambda d: dt.date(2024, 3, d)
    series = ("MEX", "MXN", "USD", "Banco MX")
    quotes = spark.createDataFrame(
        [(*series, day(4), 17.5), (*series, day(9), 99.0), ("MEX", "MXN", "USD", "Otra", day(7), 50.0)],
        "country string, unit string, reference_currency string, source string, source_date date, value double",
    )
    past = [(18.0, day(4), None), (16.0, day(2), None), (16.5, day(2), None), (20.0, day(5), dt.datetime(2024, 3, 6, tzinfo=UTC))]
    old = history(spark, [(v, "MXN", "USD", "MEX", since, None, "Banco MX", None, gone) for v, since, gone in past])
    got = rate_use.prices_usd(observed, quotes, old, feeds(spark)).collect()
    assert len(got) == len(prices)
    known = {RUNS[0]: (None, None), RUNS[1]: (17.5, day(4)), RUNS[2]: (17.5, day(4))}
    assert all((r.rate, r.rate_date) == known[r.run_id] for r in got)
    assert all(r.price_usd == (r.rate and pytest.approx(r.price / r.rate)) for r in got)
    early = observed.selectExpr("* except (run_id)", "'2024-03-03T06:20:00' as run_id")
    assert {r.rate for r in rate_use.prices_usd(early, quotes, old, feeds(spark)).collect()} == {16.5}


def test_rate_cross_holds_every_quote_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    quotes = {(r.country, r.unit, r.reference_currency, r.source_date, r.source): r.value for r in Q.daily_quotes(spark, base).collect()}
    crossed = Q.rate_cross(spark, base).collect()
    assert {(*r[:4], s): v for r in crossed for s, v in r.rates.items()} == quotes
    assert all(r.spread == max(r.rates.values()) - min(r.rates.values()) for r in crossed)


def test_rate_cross_sets_sources_side_by_side(spark):
    rows = [("MEX", "MXN", "USD", s, dt.date(2024, 3, d), v) for s, d, v in [("A", 4, 17.0), ("B", 4, 17.5), ("A", 5, 17.1)]]
    quotes = spark.createDataFrame(
        rows, "country string, unit string, reference_currency string, source string, source_date date, value double"
    )
    got = {r.source_date.day: (r.rates, r.spread) for r in rate_use.rate_cross(quotes).collect()}
    assert got == {4: ({"A": 17.0, "B": 17.5}, 0.5), 5: ({"A": 17.1}, 0.0)}
