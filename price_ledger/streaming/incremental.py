"""Incremental loads: keep the rate history and the price table current as
responses land.

Responses are read as a file stream (``readStream`` with the declared schema)
and each micro-batch is handled in ``foreachBatch``:

1. the batch's bodies are extracted once into small tables (rate
   observations; price-site pages, options, links and rows) written into a
   fresh ``<area>/.../batch=<id>/attempt=<a>`` folder; when a batch is replayed
   after a stop, readers take one complete attempt per batch;
2. the runs from the earliest that the batch touches on are merged again, from
   the extracted tables (the bodies are never read again) and the last version
   before that run.  The result is published as table version ``<id>``.  A
   version that is already complete is skipped, so a batch replayed after a
   stop changes nothing.

Progress lives in the streaming checkpoint and in the published versions; no
state store or watermark is needed.  A batch holding part of a run, several
runs, or a late fetch gives the same final table as one pass over all
responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import history as H
from price_ledger.operators import prices as P
from price_ledger.operators.replay import catch_up
from price_ledger.operators.snapshot import sync_runs
from price_ledger.plans.common import PRICE_SPEC, is_rate_run, price_run_time
from price_ledger.plans.price_jobs import STAGE_COLUMNS, PriceRun
from price_ledger.plans.rate_jobs import rate_observations
from price_ledger.sources import versions
from price_ledger.sources.run_notes import last_before, merged_runs, newest, publish_with_runs
from price_ledger.sources.staging import IN_PLAN, Stage, Staging
from price_ledger.streaming.source import response_stream, run_batches

_SITE_TABLES = ("pages", "options", "links", "rows", "forms", "rejects")


def _runs(rows: DataFrame) -> set[str]:
    return {r[0] for r in rows.select("run_id").distinct().collect()}


#: Greater than every run: a batch without runs merges nothing into the newest version.
_NO_RUN = "~"


def _start(spark: SparkSession, root: str, schema, first: DataFrame, touched: set[str]) -> tuple[DataFrame, set[str]]:
    """The table before the earliest touched run, and the runs in it."""
    version, held = last_before(spark, root, root, min(touched, default=_NO_RUN))
    return (first if version is None else versions.read_version(spark, root, version, schema)), held


def _after(rows: DataFrame, held: set[str]) -> DataFrame:
    return rows.where(F.col("run_id") > max(held)) if held else rows


def _publish(table: DataFrame, root: str, batch_id: int, touched: set[str]) -> None:
    spark = table.sparkSession
    known = merged_runs(spark, root, newest(spark, root))
    publish_with_runs(table, root, root, known | touched, batch_id, merged_from=min(touched, default=_NO_RUN))


def incremental_rates(
    spark: SparkSession,
    responses_path: str,
    feeds: DataFrame,
    start_history: DataFrame,
    area: str,
    *,
    max_files_per_trigger: int | None = None,
    protected_sources=H.DEFAULT_PROTECTED,
) -> DataFrame:
    """Merge rate runs as their responses land; return the published history."""
    obs_root = f"{area}/rates/observations"
    rejects_root = f"{area}/rates/rejects"
    history_root = f"{area}/rates/history"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        conformed, rejects = rate_observations(
            batch, feeds, Staging(spark, f"{area}/rates/stage/batch={batch_id}")
        )
        written = versions.write_attempt(conformed, f"{obs_root}/batch={batch_id}")
        versions.write_attempt(rejects, f"{rejects_root}/batch={batch_id}")
        touched = _runs(spark.read.schema(schemas.RATE_OBS).parquet(written).where(is_rate_run()))
        if versions.is_published(spark, history_root, batch_id):
            return
        start, held = _start(spark, history_root, schemas.RATE_HISTORY, start_history, touched)
        observed = _after(versions.read_attempts(spark, obs_root, schemas.RATE_OBS), held)
        replayed = catch_up(start, H.stage_all_runs(observed.where(is_rate_run())), protected_sources=protected_sources)
        _publish(replayed, history_root, batch_id, touched)

    run_batches(response_stream(spark, responses_path, max_files_per_trigger), on_batch, f"{area}/rates/checkpoint")
    return versions.read_current(spark, history_root, schemas.RATE_HISTORY, start_history)


def _site_from(tables: dict[str, DataFrame]) -> P.SiteExtract:
    return P.SiteExtract(**{name: tables[name] for name in _SITE_TABLES})


def sync_price_runs(site: P.SiteExtract, start_table: DataFrame,
                    country: str = P.DEFAULT_COUNTRY, stage: Stage = IN_PLAN) -> tuple[DataFrame, DataFrame]:
    """The price table after syncing every price run in ascending order, and the rows set aside.

    Each run R is synced as ``sync_snapshot`` does with its finished cities as
    scope and ``now`` = R's start time; computed for all runs at once.  The
    finished cities and snapshots are staged, so that the completion plan runs
    once although both the size check and the sync read them.
    """
    observations = P.tag_city(site, country)
    accepted, conform_rejects = P.conform_schema(observations)
    run = PriceRun(site, observations, accepted, conform_rejects, P.city_completion(site, country))
    finished = stage(run.finished.where(~is_rate_run()), "finished_cities")
    snapshots = stage(accepted.join(finished, ["run_id", "city_code"], "left_semi").select(
        "run_id", *STAGE_COLUMNS
    ), "snapshots")
    table = sync_runs(start_table, snapshots, finished, PRICE_SPEC, price_run_time, "city_code")
    return table, conform_rejects


def incremental_prices(
    spark: SparkSession,
    responses_path: str,
    start_table: DataFrame,
    area: str,
    *,
    max_files_per_trigger: int | None = None,
    country: str = P.DEFAULT_COUNTRY,
) -> DataFrame:
    """Sync each price run's finished cities as their pages land; return the table."""
    site_root = f"{area}/prices/site"
    table_root = f"{area}/prices/table"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        site = P.extract_site(batch, Staging(spark, f"{area}/prices/stage/batch={batch_id}"))
        written = {
            name: versions.write_attempt(getattr(site, name), f"{site_root}/{name}/batch={batch_id}")
            for name in _SITE_TABLES
        }
        touched = _runs(spark.read.parquet(written["pages"]).where(~is_rate_run()))
        if versions.is_published(spark, table_root, batch_id):
            return
        start, held = _start(spark, table_root, schemas.PRICE_TABLE, start_table, touched)
        stored = {name: _after(versions.read_attempts(spark, f"{site_root}/{name}"), held) for name in _SITE_TABLES}
        derived = Staging(spark, f"{area}/prices/derived/batch={batch_id}")
        table, rejects = sync_price_runs(_site_from(stored), start, country, derived)
        versions.write_attempt(rejects, f"{area}/prices/rejects/batch={batch_id}")
        _publish(table, table_root, batch_id, touched)

    run_batches(response_stream(spark, responses_path, max_files_per_trigger), on_batch, f"{area}/prices/checkpoint")
    return versions.read_current(spark, table_root, schemas.PRICE_TABLE, start_table)
