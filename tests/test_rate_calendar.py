"""One rate per series and day, against plain Python.  All rates are made up for the tests."""

import datetime as dt
import random

from price_ledger.operators.rate_use import rate_calendar
from tests.helpers import history, sorted_rows, ts

DICE = random.Random(4)
FIRST, LAST = dt.date(2024, 2, 20), dt.date(2024, 3, 20)


def some_day():
    return FIRST + dt.timedelta(DICE.randrange(35))


ROWS = [
    (DICE.choice([1.0, 2.0, -3.0, None, float("nan"), float("inf")]), DICE.choice(["COP", "cop", None]), "USD", "COL",
     DICE.choice([some_day(), some_day(), None]), DICE.choice([some_day(), some_day(), None]), DICE.choice(["a", "b", "c"]),
     ts(1), DICE.choice([None, None, None, ts(2)]))
    for _ in range(60)
]
ROWS += ROWS[:10]


def expected():
    series = {}
    for value, unit, reference, country, since, until, source, _, deleted in ROWS:
        if deleted is None and unit and since and value in (1.0, 2.0, -3.0):
            series.setdefault((country, unit, reference, source), []).append((since, value, until))
    out = []
    for key, rows in series.items():
        day = min(rows, key=lambda r: r[0])[0]
        while day <= LAST:
            holding = [r[:2] for r in rows if r[0] <= day and (r[2] is None or day < r[2])]
            since, value = max(holding, default=(None, None))
            out.append((*key, day, value, since))
            day += dt.timedelta(1)
    return sorted(out, key=repr)


def test_every_day_has_the_rate_that_holds(spark):
    found = sorted_rows(rate_calendar(history(spark, ROWS), LAST))
    assert found == expected()
    assert any(row[5] is None for row in found)


def test_no_run_or_no_rates(spark):
    assert rate_calendar(history(spark, ROWS), None).count() == 0
    assert rate_calendar(history(spark, []), LAST).count() == 0
