"""End-to-end rate jobs: the daily load and the catch-up replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import history as H
from price_ledger.operators.rates import conform_rates, extract_rates
from price_ledger.operators.replay import catch_up
from price_ledger.plans.common import is_rate_run, latest_run, write_rejects
from price_ledger.sources import versions
from price_ledger.sources.responses import require_usable
from price_ledger.sources.run_notes import merged_runs, newest, publish_with_runs
from price_ledger.sources.staging import IN_PLAN, Stage, Staging


def rate_observations(responses: DataFrame, feeds: DataFrame,
                      stage: Stage = IN_PLAN) -> tuple[DataFrame, DataFrame]:
    """Conformed observations of every feed, and all rejects on the way."""
    obs, extract_rejects = extract_rates(responses, feeds, stage=stage)
    accepted, conform_rejects = conform_rates(obs)
    return accepted, extract_rejects.unionByName(conform_rejects)


def history_root(area: str) -> str:
    return f"{area.rstrip('/')}/history"


def _publish_history(history: DataFrame, area: str, runs: set[str]) -> DataFrame:
    """Publish ``history`` with a note of all runs in it."""
    version = publish_with_runs(history, history_root(area), area, runs)
    return versions.read_version(history.sparkSession, history_root(area), version, schemas.RATE_HISTORY)


def daily_rate_load(
    spark: SparkSession,
    responses: DataFrame,
    feeds: DataFrame,
    start_history: DataFrame,
    area: str,
    *,
    run_id: str | None = None,
    protected_sources=H.DEFAULT_PROTECTED,
    now=None,
    strict: bool = False,
) -> DataFrame:
    """Extract, validate, stage run ``run_id`` and merge it into the current history.

    The current history is the newest complete version under ``area`` (the
    ``start_history`` before the first publish).  Nothing becomes current
    before the final publish, so a stop leaves the previous version current.
    With ``strict`` the job fails if any response of the run is unusable.
    """
    run_id = run_id or latest_run(responses, rate=True)
    polls = responses.where(F.col("run_id") == run_id)
    if strict:
        require_usable(polls)
    conformed, rejects = rate_observations(
        polls, feeds, Staging(spark, f"{area}/stage"))
    write_rejects(rejects, area)
    # The staged set of this run becomes the current version of the staging
    # table, replacing earlier staged sets for readers without deleting them.
    staging = f"{area.rstrip('/')}/staging"
    staged = versions.read_version(
        spark, staging, versions.publish(H.stage_rates(conformed, run_id), staging), schemas.RATE_STAGE
    )
    current = versions.read_current(spark, history_root(area), schemas.RATE_HISTORY, start_history)
    runs = merged_runs(spark, area, newest(spark, history_root(area))) | {run_id}
    merged = H.merge_rates(current, staged, protected_sources=protected_sources, now=now)
    return _publish_history(merged, area, runs)


def catch_up_rates(
    spark: SparkSession,
    responses: DataFrame,
    feeds: DataFrame,
    start_history: DataFrame,
    area: str,
    *,
    protected_sources=H.DEFAULT_PROTECTED,
) -> DataFrame:
    """Merge every rate run that the history under ``area`` lacks, in ascending order, in one job.

    Merging starts from the newest version that holds no run after a missing one (the
    ``start_history`` if there is none), so runs merged ahead of a missing one are merged again,
    in their order; their responses must be there.  Earlier runs are not read.  Each run merges
    with ``now`` = its date at 22:22:00 UTC.  The result is published once, as one version;
    without missing runs the current version stays.
    """
    root = history_root(area)
    landed = {r[0] for r in responses.where(is_rate_run()).select("run_id").distinct().collect()}
    complete = versions.complete_versions(spark, root)
    runs = landed | merged_runs(spark, area, newest(spark, root))
    start, held = start_history, set()
    for version in reversed(complete):
        merged = merged_runs(spark, area, version)
        if max(merged, default="") < min(runs - merged, default="~"):
            start, held = versions.read_version(spark, root, version, schemas.RATE_HISTORY), merged
            break
    missing = runs - held
    if not missing:
        return start
    if missing - landed:
        raise ValueError(f"responses of runs to merge again are not there: {sorted(missing - landed)}")
    responses = responses.where(F.col("run_id").isin(sorted(missing)))
    conformed, rejects = rate_observations(responses, feeds, Staging(spark, f"{area}/stage"))
    write_rejects(rejects, area)
    staged_runs = H.stage_all_runs(conformed)
    replayed = catch_up(start, staged_runs, protected_sources=protected_sources)
    return _publish_history(replayed, area, runs)
