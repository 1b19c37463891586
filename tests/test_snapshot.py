"""Snapshot sync: the shipment rules and the price laws (rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import snapshot as SN
from price_ledger.plans.common import PRICE_SPEC, SHIPMENT_SPEC, price_run_time
from tests.helpers import sorted_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def day(d):
    return dt.date(2024, 1, d) if d else None


def ship(no, d, status, country="MEX", advice="x", deleted=None):
    return (no, country, "A", "B", day(1), day(d), True, "S", status, advice, T0, T0, deleted)


def extract(no, d, status, country="MEX", advice="x"):
    return (no, country, "A", "B", day(1), day(d), True, "S", status, advice)


def sync(spark, live, snap):
    t = spark.createDataFrame(live, schemas.SHIPMENTS)
    s = spark.createDataFrame(snap, schemas.SHIPMENT_EXTRACT)
    out = SN.sync_snapshot(t, s, SHIPMENT_SPEC, now=NOW)
    return sorted(
        ((r.no, r.shipment_date.day if r.shipment_date else None, r.status, r.created_at == NOW.replace(tzinfo=None),
          r.deleted_at is not None) for r in out.collect()), key=repr)


def test_change_tombstones_and_inserts(spark):
    assert sync(spark, [ship("1", 1, "a")], [extract("1", 1, "b")]) == [
        ("1", 1, "a", False, True), ("1", 1, "b", True, False)]


def test_d1_other_countries_never_vanish(spark):
    assert sync(spark, [ship("1", 1, "a", "COL")], [extract("2", 1, "a", "COL")]) == [
        ("1", 1, "a", False, False), ("2", 1, "a", True, False)]


def test_d2_null_equals_empty_text(spark):
    assert sync(spark, [ship("1", 1, None)], [extract("1", 1, "")]) == [("1", 1, None, False, False)]


def test_d3_one_changed_line_tombstones_the_document(spark):
    assert sync(spark, [ship("1", 1, "a"), ship("1", 2, "a")], [extract("1", 1, "a")]) == [
        ("1", 1, "a", False, True), ("1", 1, "a", True, False), ("1", 2, "a", False, True)]


def test_d4_null_shipment_date_is_inserted_again(spark):
    assert sync(spark, [ship("1", None, "a")], [extract("1", None, "a")]) == [
        ("1", None, "a", False, False), ("1", None, "a", True, False)]


def test_d5_empty_extract_tombstones_the_country(spark):
    assert sync(spark, [ship("1", 1, "a")], []) == [("1", 1, "a", False, True)]


def test_d6_duplicate_extract_rows_all_inserted(spark):
    assert sync(spark, [], [extract("1", 1, "a"), extract("1", 1, "a")]) == [
        ("1", 1, "a", True, False), ("1", 1, "a", True, False)]


def test_d7_uncompared_column_does_not_matter(spark):
    live = [ship("1", 1, "a")]
    t = spark.createDataFrame(live, schemas.SHIPMENTS).withColumn("created_at", F.lit(NOW))
    s = spark.createDataFrame([extract("1", 1, "a")], schemas.SHIPMENT_EXTRACT)
    assert SN.vanished(t, s, SHIPMENT_SPEC).count() == 0


def price(city, cat, name, value, label="Arroz", deleted=None, country="MEX"):
    return (country, city, "Norte", cat, label, name, value, T0, T0, deleted)


def stage(city, cat, name, value, label="Arroz"):
    return ("MEX", city, "Norte", cat, label, name, value)


def test_price_sync_laws(spark):
    target = spark.createDataFrame(
        [price("01", "010", "a", 1.0), price("01", "010", "b", 2.0), price("02", "010", "a", 1.0),
         price("01", "010", "c", 3.0, deleted=T0), price("01", "010", "a", 1.0, country="COL")],
        schemas.PRICE_TABLE,
    )
    snap = spark.createDataFrame(
        [stage("01", "010", "a", 1.0), stage("01", "010", "b", 2.5), stage("01", "020", "n", 4.0)],
        schemas.PRICE_STAGE,
    )
    scope = spark.createDataFrame([("01",)], "city_code string")
    once = SN.sync_snapshot(target, snap, PRICE_SPEC, now=NOW, scope_rows=scope)
    # No row is removed.
    assert once.count() == target.count() + 2
    # Every snapshot row has an equal live row.
    live = once.where("deleted_at IS NULL").select(*schemas.PRICE_STAGE.names)
    assert snap.exceptAll(live).count() == 0
    # City 02 is out of scope; the COL row never vanishes.
    assert once.where("city_code = '02' AND deleted_at IS NULL").count() == 1
    # A second sync changes nothing.
    again = SN.sync_snapshot(once, snap, PRICE_SPEC, now=NOW, scope_rows=scope)
    assert sorted_rows(again) == sorted_rows(once)
    diff = {r.name: (r.status, r.old_price, r.new_price)
            for r in SN.snapshot_diff(target, snap, PRICE_SPEC, scope_rows=scope).collect()}
    assert diff == {"a": ("unchanged", 1.0, 1.0), "b": ("changed", 2.0, 2.5), "n": ("new", None, 4.0)}


@pytest.mark.parametrize("seed", [0, 1])
def test_sync_runs_equals_run_by_run_sync(spark, seed):
    import random

    rnd = random.Random(seed)
    runs = [f"2024-0{m}-01T06:20:00" for m in range(1, 6)]
    cities = ["01", "02"]
    names = ["a", "b", "c"]
    target_rows = [price(c, "010", n, float(rnd.randint(1, 2))) for c in cities for n in names
                   if rnd.random() < 0.7]
    target_rows.append(target_rows[0])  # a key live twice
    snaps, scopes = [], []
    for run in runs:
        for c in cities:
            if rnd.random() < 0.7:
                scopes.append((run, c))
                for n in names:
                    if rnd.random() < 0.6:
                        snaps.append((run, *stage(c, "010", n, float(rnd.randint(1, 2)))))
    target = spark.createDataFrame(target_rows, schemas.PRICE_TABLE)
    snapshots = spark.createDataFrame(snaps, "run_id string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRICE_STAGE.fields))
    scope_df = spark.createDataFrame(scopes, "run_id string, city_code string")
    at_once = SN.sync_runs(target, snapshots, scope_df, PRICE_SPEC, price_run_time, "city_code")
    # A frame that shrinks from row to row takes quadratic time over the runs of a product.
    assert "unboundedfollowing" not in at_once._jdf.queryExecution().toString().lower()
    table = target
    for run in runs:
        now = dt.datetime.fromisoformat(run).replace(tzinfo=dt.timezone.utc)
        snap = snapshots.where(F.col("run_id") == run).drop("run_id")
        scope = scope_df.where(F.col("run_id") == run).select("city_code")
        table = spark.createDataFrame(
            SN.sync_snapshot(table, snap, PRICE_SPEC, now=now, scope_rows=scope).collect(),
            schemas.PRICE_TABLE,
        )
    assert sorted_rows(at_once) == sorted_rows(table)
