"""End-to-end jobs and incremental loads over the small test tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import history as H
from price_ledger.operators.snapshot import sync_snapshot
from price_ledger.plans import price_jobs, rate_jobs
from price_ledger.plans.common import PRICE_SPEC, latest_run
from price_ledger.sources import versions
from price_ledger.sources.tables import read_table
from price_ledger.streaming import incremental
from tests.helpers import sorted_rows


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def landed_in_parts(spark, base):
    """The responses rewritten as several files, so that streams see several batches."""
    folder = versions.new_area(spark, "landed")
    read_table(spark, base, "responses").repartitionByRange(4, "fetched_at").write.parquet(folder)
    return folder


def test_daily_rate_load_equals_merge_and_is_idempotent(spark, base):
    responses, feeds = read_table(spark, base, "responses"), read_table(spark, base, "feeds")
    start = read_table(spark, base, "fx_history")
    area = versions.new_area(spark, "daily")
    first = rate_jobs.daily_rate_load(spark, responses, feeds, start, area)
    conformed, _ = rate_jobs.rate_observations(responses, feeds)
    staged = H.stage_rates(conformed, latest_run(responses, rate=True))
    assert sorted_rows(first) == sorted_rows(H.merge_rates(start, staged))
    second = rate_jobs.daily_rate_load(spark, responses, feeds, start, area)
    assert sorted_rows(second) == sorted_rows(first)
    assert versions.complete_versions(spark, f"{area}/history") == [1, 2]


def test_catch_up_resumes_after_the_last_merged_run(spark, base):
    responses, feeds = read_table(spark, base, "responses"), read_table(spark, base, "feeds")
    start = read_table(spark, base, "fx_history")
    last = latest_run(responses, rate=True)
    whole = rate_jobs.catch_up_rates(spark, responses, feeds, start, versions.new_area(spark, "whole"))
    area = versions.new_area(spark, "resumed")
    rate_jobs.catch_up_rates(spark, responses.where(F.col("run_id") < last), feeds, start, area)
    # Only the new run is read: without the earlier ones the result is the same.
    resumed = rate_jobs.catch_up_rates(spark, responses.where(F.col("run_id") == last), feeds, start, area)
    assert sorted_rows(resumed) == sorted_rows(whole)
    again = rate_jobs.catch_up_rates(spark, responses, feeds, start, area)
    assert sorted_rows(again) == sorted_rows(whole)
    assert versions.complete_versions(spark, f"{area}/history") == [1, 2]


def test_catch_up_merges_days_missed_before_a_daily_load(spark, base):
    responses, feeds = read_table(spark, base, "responses"), read_table(spark, base, "feeds")
    start = read_table(spark, base, "fx_history")
    runs = sorted(r[0] for r in responses.where("run_id like 'fx-%'").select("run_id").distinct().collect())
    whole = rate_jobs.catch_up_rates(spark, responses, feeds, start, versions.new_area(spark, "whole"))
    area = versions.new_area(spark, "missed")
    rate_jobs.catch_up_rates(spark, responses.where(F.col("run_id") <= runs[0]), feeds, start, area)
    rate_jobs.daily_rate_load(spark, responses, feeds, start, area)
    caught_up = rate_jobs.catch_up_rates(spark, responses.where(F.col("run_id") > runs[0]), feeds, start, area)
    assert len(runs) > 2 and sorted_rows(caught_up) == sorted_rows(whole)


def test_incremental_rates_equals_catch_up_and_survives_replay(spark, base, landed_in_parts):
    feeds, start = read_table(spark, base, "feeds"), read_table(spark, base, "fx_history")
    responses = read_table(spark, base, "responses")
    expected = rate_jobs.catch_up_rates(spark, responses, feeds, start, versions.new_area(spark, "cu"))
    area = versions.new_area(spark, "inc_rates")
    got = incremental.incremental_rates(spark, landed_in_parts, feeds, start, area, max_files_per_trigger=1)
    assert versions.complete_versions(spark, f"{area}/rates/history") == [0, 1, 2, 3]
    assert sorted_rows(got) == sorted_rows(expected)
    again = incremental.incremental_rates(spark, landed_in_parts, feeds, start, area, max_files_per_trigger=1)
    assert sorted_rows(again) == sorted_rows(expected)


@pytest.fixture(scope="module")
def landed_late(spark, base):
    """Three runs of each kind in batches that come back to earlier runs: A, B, A, B, C, B."""
    rows = read_table(spark, base, "responses")
    ids = [r[0] for r in rows.select("run_id").distinct().sort("run_id").collect()]
    kinds = [[r for r in ids if r.startswith("fx-") == rate][-3:] for rate in (True, False)]
    folder = versions.new_area(spark, "late")
    for run, part in ((0, 0), (1, 0), (0, 1), (1, 1), (2, None), (1, 2)):
        batch = rows.where(F.col("run_id").isin([k[run] for k in kinds]))
        if part is not None:
            batch = batch.where(F.col("response_id") % 3 == part)
        batch.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_incremental_rates_come_back_to_earlier_runs(spark, base, landed_late):
    feeds, start = read_table(spark, base, "feeds"), read_table(spark, base, "fx_history")
    landed = spark.read.schema(schemas.RESPONSES).parquet(landed_late)
    expected = rate_jobs.catch_up_rates(spark, landed, feeds, start, versions.new_area(spark, "cu"))
    area = versions.new_area(spark, "inc_rates")
    got = incremental.incremental_rates(spark, landed_late, feeds, start, area, max_files_per_trigger=1)
    assert sorted_rows(got) == sorted_rows(expected)


def test_a_new_run_is_merged_without_the_earlier_ones(spark, base, landed_late, monkeypatch):
    feeds, start = read_table(spark, base, "feeds"), read_table(spark, base, "fx_history")
    replayed, catch_up = [], incremental.catch_up

    def noted(history, staged, **options):
        replayed.append(sorted(r[0] for r in staged.select("run_id").distinct().collect()))
        return catch_up(history, staged, **options)

    monkeypatch.setattr(incremental, "catch_up", noted)
    area = versions.new_area(spark, "inc_rates")
    incremental.incremental_rates(spark, landed_late, feeds, start, area, max_files_per_trigger=1)
    runs = replayed[-2]
    assert len(runs) == 1 and runs[0] == max(max(r) for r in replayed if r)


def test_incremental_prices_come_back_to_earlier_runs(spark, base, landed_late):
    start = read_table(spark, base, "price_live")
    whole = incremental.incremental_prices(spark, landed_late, start, versions.new_area(spark, "whole"))
    area = versions.new_area(spark, "inc_prices")
    got = incremental.incremental_prices(spark, landed_late, start, area, max_files_per_trigger=1)
    assert sorted_rows(got) == sorted_rows(whole)
    assert versions.list_dir(spark, f"{area}/prices/rejects")


def test_incremental_prices_equals_run_by_run_sync(spark, base, landed_in_parts):
    responses, start = read_table(spark, base, "responses"), read_table(spark, base, "price_live")
    run = price_jobs.price_run(responses)
    runs = sorted(r.run_id for r in responses.where(~F.col("run_id").startswith("fx-"))
                  .select("run_id").distinct().collect())
    table = start
    for run_id in runs:
        now = dt.datetime.fromisoformat(run_id).replace(tzinfo=dt.timezone.utc)
        synced = sync_snapshot(table, run.snapshot(run_id), PRICE_SPEC, now=now,
                               scope_rows=run.finished_in(run_id))
        table = spark.createDataFrame(synced.collect(), schemas.PRICE_TABLE)
    area = versions.new_area(spark, "inc_prices")
    got = incremental.incremental_prices(spark, landed_in_parts, start, area, max_files_per_trigger=2)
    assert sorted_rows(got) == sorted_rows(table)


def test_price_snapshot_run_resumes_and_table_load_is_repeatable(spark, base):
    responses = read_table(spark, base, "responses")
    manifest, start = read_table(spark, base, "manifest"), read_table(spark, base, "price_live")
    area = versions.new_area(spark, "snapshot_run")
    added = price_jobs.price_snapshot_run(spark, responses, manifest, area)
    assert added.count() > 0
    assert price_jobs.price_snapshot_run(spark, responses, manifest, area).count() == 0
    loaded = price_jobs.price_table_load(spark, responses, manifest, start, area)
    reloaded = price_jobs.price_table_load(spark, responses, manifest, start, area)
    assert sorted_rows(reloaded) == sorted_rows(loaded)
