"""Plan checks and properties that must not depend on how data is partitioned."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from price_ledger.functions.text import grouped_decimal
from price_ledger.operators import history as H
from price_ledger.operators import prices as P
from price_ledger.operators import rates as RT
from price_ledger.operators import snapshot as SN
from price_ledger.plans import queries as Q
from price_ledger.plans.common import PRICE_SPEC, SHIPMENT_SPEC
from price_ledger.sources import versions
from price_ledger.sources.staging import Staging
from price_ledger.sources.tables import read_table
from tests.helpers import sorted_rows

CROSS = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _staged(spark, base):
    h = read_table(spark, base, "fx_history")
    return h, h.where(H.is_open()).select(
        F.col("since").alias("source_date"), F.col("value") + 1, "unit", "reference_currency", "source",
        "country",
    ).toDF("source_date", "value", "unit", "reference_currency", "source", "country")


def test_merges_and_syncs_have_only_equi_joins(spark, base):
    hist, staged = _staged(spark, base)
    ships, snap = read_table(spark, base, "shipments"), read_table(spark, base, "shipment_snapshot")
    prices = read_table(spark, base, "price_live")
    for df in (
        H.merge_rates(hist, staged),
        H.merge_rates(hist, staged, close_scope="series"),
        SN.sync_snapshot(ships, snap, SHIPMENT_SPEC),
        SN.sync_snapshot(prices, prices.drop("created_at", "updated_at", "deleted_at"), PRICE_SPEC),
    ):
        assert not CROSS.search(plan_of(df))


def test_only_the_parse_leaves_the_jvm(spark, base):
    hist, staged = _staged(spark, base)
    for df in (H.merge_rates(hist, staged), H.history_validation(hist)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_filters_and_projection_reach_the_scan(spark, base):
    from price_ledger.sources.responses import counted

    plan = plan_of(counted(read_table(spark, base, "responses"), ["price_list"]).select("response_id"))
    assert "EqualTo(status,200)" in plan and "EqualTo(feed,price_list)" in plan
    assert "ReadSchema: struct<response_id:bigint,feed:string,status:int,body:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, base):
    ships, snap = read_table(spark, base, "shipments"), read_table(spark, base, "shipment_snapshot")
    a = SN.sync_snapshot(ships, snap, SHIPMENT_SPEC)
    b = SN.sync_snapshot(ships.repartition(7), snap.repartition(3), SHIPMENT_SPEC)
    assert sorted_rows(a) == sorted_rows(b)
    hist, staged = _staged(spark, base)
    assert sorted_rows(H.merge_rates(hist, staged)) == sorted_rows(
        H.merge_rates(hist.repartition(5), staged.repartition(2))
    )


def _reference_number(text, dec, grp):
    """Python reading of a number printed with a decimal and an optional group separator."""
    if grp:
        parts = text.split(dec) if dec in text else [text]
        if len(parts) > 2:
            return None
        head = parts[0]
        groups = head.split(grp)
        if len(groups) > 1 and not (1 <= len(groups[0]) <= 3 and all(len(g) == 3 for g in groups[1:])):
            return None
        head = "".join(groups)
    else:
        parts = text.split(dec) if dec in text else [text]
        if len(parts) > 2:
            return None
        head = parts[0]
    if not head.isdigit() or not head.isascii():
        return None
    if len(parts) == 2:
        if not parts[1].isdigit() or not parts[1].isascii():
            return None
        return float(f"{head}.{parts[1]}")
    return float(head)


@settings(max_examples=60, deadline=None)
@given(
    st.text(alphabet="0123456789.,", min_size=1, max_size=9),
    st.sampled_from([(",", "."), (".", ","), (".", None)]),
)
def test_grouped_decimal_matches_python_reading(spark, text, seps):
    dec, grp = seps
    row = spark.createDataFrame([(text, dec, grp)], "t string, d string, g string").select(
        grouped_decimal(F.col("t"), F.col("d"), F.col("g")).alias("v")
    ).first()
    assert row.v == _reference_number(text, dec, grp)


def test_backfill_windows_never_sort_a_whole_series(spark):
    import datetime as dt

    from price_ledger import schemas

    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    obs = spark.createDataFrame(
        [(i, "fx-x", "F", at + dt.timedelta(hours=i), at.date(), float(i % 3), "U", "USD", "S", "ZZ")
         for i in range(50)],
        schemas.RATE_OBS,
    )
    plan = plan_of(H.rate_history(obs))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows
    per_series = [w for w in windows if "_bucket" not in w]
    # Only the per-(series, day) summary is windowed without the day bucket.
    assert all("_edge_value" in w for w in per_series)


@pytest.mark.parametrize("query", [Q.scan_responses, Q.latest_responses, Q.select_elements])
def test_bodies_and_element_texts_are_not_shuffled(spark, base, query):
    execution = query(spark, base)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    assert "body#" in plan
    assert not re.search(r"\) Exchange\nInput[^\n]*\b(body|text)#", plan)


class Recorder(Staging):
    """Staging that notes what each written table reads."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.scans = []

    def note(self, df):
        self.scans += re.findall(r"FileScan parquet \[[^\]]*\bbody#", plan_of(df))

    def __call__(self, df, name):
        self.note(df)
        return super().__call__(df, name)


def test_each_body_is_read_once(spark, base):
    responses, feeds = read_table(spark, base, "responses"), read_table(spark, base, "feeds")
    site = Recorder(spark, versions.new_area(spark, "site"))
    extract = P.extract_site(responses, site)
    for df in (P.city_completion(extract), P.tag_city(extract), P.price_requests(extract), extract.forms):
        site.note(df)
    assert len(site.scans) == 1
    rates = Recorder(spark, versions.new_area(spark, "rates"))
    for df in RT.html_pair_rates(responses, feeds, rates):
        rates.note(df)
    assert len(rates.scans) == 1
