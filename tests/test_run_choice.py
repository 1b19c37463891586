"""Choosing the run and time of price jobs, resuming them, and failing on bad responses.

All pages are made up for the tests."""

import datetime as dt

import pytest

from price_ledger import schemas
from price_ledger.plans import price_jobs, rate_jobs
from price_ledger.plans import queries as Q
from price_ledger.sources import city_csv, versions
from tests.helpers import feeds, history, responses, ts

RUNS = ["2024-03-01T06:20:00", "2024-03-02T06:20:00"]
CITIES = "<select><option>choose<option value=01>Leon<option value=02>Leon<option value=03>Merida</select>"


def tree(code):
    return f'<table><tr><td class="textos_nodos"><a href="?codigo={code}">Food</a></td></tr></table>'


def prices(price):
    return f'<table><tr class="textos_tablas"><td>Rice</td><td>${price}</td></tr></table>'


def landed(run, day):
    rows = [(f"{day}0", "city_list", None, None, CITIES)]
    for n, city in enumerate(("01", "02", "03")):
        rows.append((f"{day}1{n}", "category_tree", city, None, tree(7)))
        rows.append((f"{day}2{n}", "price_list", city, "7", prices(day * 10 + n)))
    return [(int(i), run, feed, city, category, 200, body, ts(day, 7)) for i, feed, city, category, body in rows]


@pytest.fixture(scope="module")
def base(spark):
    folder = versions.new_area(spark, "tables")
    tables = {
        "responses": responses(spark, landed(RUNS[0], 1) + landed(RUNS[1], 2)),
        "manifest": spark.createDataFrame(
            [(RUNS[0], "01", 1, "x", ts(1, 9)), (RUNS[0], "03", 1, "x", ts(1, 9)), (RUNS[1], "03", 1, "x", ts(2, 9))],
            schemas.MANIFEST,
        ),
        "price_live": spark.createDataFrame([], schemas.PRICE_TABLE),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pending_cities_are_told_apart_by_code(spark, base):
    def pending(run_id=None):
        return {tuple(r) for r in Q.pending_cities(spark, base, run_id).collect()}

    assert pending() == {(RUNS[1], "01", "Leon"), (RUNS[1], "02", "Leon")}
    assert pending(RUNS[0]) == {(RUNS[0], "02", "Leon")}


def test_a_sync_of_an_earlier_run_bears_the_given_time(spark, base):
    now = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    synced = Q.sync_snapshot(spark, base, run_id=RUNS[0], now=now)
    assert {r.price for r in synced.collect()} == {10.0, 11.0, 12.0}
    assert {int(r[0]) for r in synced.selectExpr("unix_seconds(created_at)").collect()} == {int(now.timestamp())}
    assert {r.price for r in Q.sync_snapshot(spark, base).collect()} == {20.0, 21.0, 22.0}


def test_pages_of_written_cities_are_not_read(spark, base, monkeypatch):
    read, price_run = [], price_jobs.price_run

    def noted(pages, *args, **options):
        read.extend(r.city_code for r in pages.select("city_code").distinct().collect())
        return price_run(pages, *args, **options)

    monkeypatch.setattr(price_jobs, "price_run", noted)
    added = Q.price_snapshot_run(spark, base, run_id=RUNS[0])
    assert [r.city_code for r in added.collect()] == ["02"] and set(read) == {None, "02"}


def test_strict_jobs_fail_on_a_bad_response(spark, base):
    table = responses(spark, [*landed(RUNS[0], 1), (99, RUNS[0], "price_list", "02", "7", 503, None, ts(1, 6)),
                              (100, "fx-2024-03-01", "COL", None, None, 200, None, ts(1, 6))])
    manifest = Q.read_table(spark, base, "manifest")
    area = versions.new_area(spark, "strict")
    with pytest.raises(ValueError, match="response 99 .*503"):
        price_jobs.price_snapshot_run(spark, table, manifest, area, run_id=RUNS[0], strict=True)
    assert price_jobs.price_snapshot_run(spark, table, manifest, area, run_id=RUNS[0]).count() == 1
    with pytest.raises(ValueError, match="response 100 .*empty body"):
        rate_jobs.daily_rate_load(spark, table, feeds(spark), history(spark, []), area, strict=True)


def test_files_overtaken_by_later_fetches_are_written_anew(spark):
    again = [
        (201, RUNS[0], "price_list", "01", "7", 200, prices(99), ts(1, 12)),  # fetched after it was written
        (202, RUNS[0], "price_list", "02", "7", 200, prices(98), ts(1, 12)),  # never written
        (203, RUNS[0], "price_list", "03", "8", 200, prices(97), ts(1, 12)),  # not a category of the city
        (204, RUNS[1], "category_tree", "01", None, 200, tree(8), ts(2, 12)),  # calls for a page that isn't there
        (205, RUNS[1], "price_list", "02", "7", 503, None, ts(2, 12)),  # not usable
        (206, RUNS[1], "category_tree", "03", None, 200, tree(7), ts(2, 12)),
    ]
    table = responses(spark, landed(RUNS[0], 1) + landed(RUNS[1], 2) + again)
    written = [(RUNS[0], "01", ts(1, 8)), (RUNS[0], "01", ts(1, 9)), (RUNS[0], "03", ts(1, 9))]
    written += [(RUNS[1], city, ts(2, 9)) for city in ("01", "02", "03")]
    manifest = spark.createDataFrame([(run, city, 1, "x", at) for run, city, at in written], schemas.MANIFEST)
    area = versions.new_area(spark, "refresh")
    files = price_jobs.refresh_city_files(spark, table, manifest, area).collect()
    times = [dt.datetime.fromtimestamp(t.timestamp(), dt.timezone.utc) for r in files for t in (r.last_written, r.last_fetched)]
    assert {(r.run_id, r.city_code, r.n_rows) for r in files} == {(RUNS[0], "01", 1), (RUNS[1], "03", 1)}
    assert sorted(times) == [ts(1, 9), ts(1, 12), ts(2, 9), ts(2, 12)]
    rows = city_csv.load_city_csv(spark, [r.path for r in files]).collect()
    assert {(r.city_code, r.price) for r in rows} == {("01", 99.0), ("03", 22.0)}
    assert price_jobs.refresh_city_files(spark, table, manifest, area).count() == 0
