"""End-to-end price jobs: the daily snapshot run and the table load."""

from __future__ import annotations

import datetime as dt

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import prices as P
from price_ledger.operators.snapshot import sync_snapshot
from price_ledger.plans.common import PRICE_SPEC, latest_run, write_rejects
from price_ledger.sources import city_csv, versions
from price_ledger.sources.responses import require_usable
from price_ledger.sources.staging import IN_PLAN, Stage, Staging

STAGE_COLUMNS = [f.name for f in schemas.PRICE_STAGE.fields]


@dataclass
class PriceRun:
    """All tables of the price site for every run, derived from one extraction."""

    site: P.SiteExtract
    observations: DataFrame
    accepted: DataFrame
    conform_rejects: DataFrame
    completion: DataFrame

    @property
    def finished(self) -> DataFrame:
        return self.completion.where("finished").select("run_id", "city_code")

    def snapshot(self, run_id: str, finished_cities: DataFrame | None = None) -> DataFrame:
        """Conformed rows of ``run_id`` in its finished cities, without run_id.

        ``finished_cities`` (city_code) may be given when already computed.
        """
        rows = self.accepted.where(F.col("run_id") == run_id)
        cities = finished_cities if finished_cities is not None else self.finished_in(run_id)
        # One row per finished city of one run: broadcast, so a hot city's rows
        # are not joined by one task.
        return rows.join(cities, "city_code", "left_semi").select(*STAGE_COLUMNS)

    def finished_in(self, run_id: str) -> DataFrame:
        return self.finished.where(F.col("run_id") == run_id).select("city_code")

    def rejects(self) -> DataFrame:
        conform = self.conform_rejects.select(
            F.lit(None).cast("bigint").alias("response_id"), "run_id",
            F.lit("price_list").alias("feed"), "city_code", "category_code",
            F.lit("conform_schema").alias("stage"), F.lit(None).cast("int").alias("pos"),
            "reason", F.lit(1).alias("n"),
        )
        return P.dedupe_rejects(self.site.rejects).unionByName(conform)


def price_run(responses: DataFrame, country: str = P.DEFAULT_COUNTRY,
              stage: Stage = IN_PLAN, stage_derived: bool = False) -> PriceRun:
    """Extract the price site once; ``stage_derived`` for jobs that read the
    derived tables from several actions."""
    site = P.extract_site(responses, stage, stage_derived=stage_derived)
    observations = P.tag_city(site, country)
    accepted, conform_rejects = P.conform_schema(observations)
    return PriceRun(site, observations, accepted, conform_rejects, P.city_completion(site, country))


def written_cities(manifests: list[DataFrame], run_id: str) -> DataFrame:
    out = None
    for m in manifests:
        part = m.where(F.col("run_id") == run_id).select("run_id", "city_code")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def price_snapshot_run(
    spark: SparkSession,
    responses: DataFrame,
    earlier_manifest: DataFrame,
    area: str,
    *,
    run_id: str | None = None,
    country: str = P.DEFAULT_COUNTRY,
    strict: bool = False,
) -> DataFrame:
    """Write each finished city of run ``run_id`` not yet written, once, resumably.

    Cities recorded in ``earlier_manifest`` or in the manifest under ``area``
    are skipped: their pages aren't even read.  With ``strict`` the job fails if
    the site answered any of the remaining requests without a usable page.
    Returns the manifest rows added by this execution.
    """
    run_id = run_id or latest_run(responses, rate=False)
    done = written_cities([earlier_manifest, city_csv.read_manifest(spark, area)], run_id)
    # At most one code per city of the site; as a list they are filtered within the scan.
    written = [r.city_code for r in done.collect()]
    of_others = F.col("city_code").isNull() | ~F.col("city_code").isin(written)
    pages = responses.where((F.col("run_id") == run_id) & of_others)
    if strict:
        require_usable(pages)
    run = price_run(pages, country, Staging(spark, f"{area}/stage"), stage_derived=True)
    write_rejects(run.rejects(), area)
    pending = run.finished.where(F.col("run_id") == run_id).join(
        done, ["run_id", "city_code"], "left_anti"
    )
    return city_csv.write_city_csv(run.accepted, pending, area, run_id)


def _last_fetched(site: P.SiteExtract) -> DataFrame:
    """When the newest page that a city's file is made from was fetched: its tree or a category's price page."""
    city = ["run_id", "city_code"]
    pages = P.run_categories(site).join(P.category_pages(site), [*city, "category_code"]).select(*city, "page_id")
    used = P.city_trees(site).withColumnRenamed("tree_id", "page_id").unionByName(pages)
    fetched = site.pages.select(F.col("response_id").alias("page_id"), "fetched_at")
    return used.join(fetched, "page_id").groupBy(*city).agg(F.max("fetched_at").alias("last_fetched"))


def refresh_city_files(
    spark: SparkSession, responses: DataFrame, earlier_manifest: DataFrame, area: str, *, country: str = P.DEFAULT_COUNTRY
) -> DataFrame:
    """Write the files of written cities anew whose pages were fetched again since, in every run.

    A city that isn't finished keeps its file, and one never written is left to
    :func:`price_snapshot_run`.  Only the pages of cities with later fetches are read.  Returns a
    row per new file; a second execution finds nothing to do.
    """
    # Pages that land while the job runs weren't read: they must count as later than the new files.
    started = dt.datetime.now(dt.timezone.utc)
    stage = Staging(spark, f"{area.rstrip('/')}/stage")
    city = ["run_id", "city_code"]
    written = earlier_manifest.unionByName(city_csv.read_manifest(spark, area)).groupBy(*city).agg(
        F.max("written_at").alias("last_written")
    )
    fetched = responses.where("status = 200").groupBy(*city).agg(F.max("fetched_at").alias("_fetched"))
    overtaken = stage(written.join(fetched, city).where("_fetched > last_written").drop("_fetched"), "overtaken")
    # City lists serve all cities of their run.
    wanted = overtaken.select(*city).unionByName(overtaken.select("run_id", F.lit(None).cast("string").alias("city_code")))
    of = F.when(F.col("r.feed") != "city_list", F.col("r.city_code"))
    pages = responses.alias("r").join(
        wanted.distinct().alias("w"), (F.col("r.run_id") == F.col("w.run_id")) & of.eqNullSafe(F.col("w.city_code")), "left_semi"
    )
    run = price_run(pages, country, stage, stage_derived=True)
    stale = stage(
        overtaken.join(_last_fetched(run.site), city).where("last_fetched > last_written").join(run.finished, city, "left_semi"),
        "stale",
    )
    files = city_csv.write_city_csv(run.accepted, stale, area, written_at=started)
    return files.join(stale, city).select(*city, "n_rows", "last_written", "last_fetched", "path")


def price_table_load(
    spark: SparkSession,
    responses: DataFrame,
    earlier_manifest: DataFrame,
    start_table: DataFrame,
    area: str,
    *,
    run_id: str | None = None,
    now=None,
) -> DataFrame:
    """Load the city files written for run ``run_id``, sync them into the price
    table and publish the result as a new version.

    The scope is the cities whose files were written under ``area`` for the
    run; loading the same files again changes nothing.
    """
    run_id = run_id or latest_run(responses, rate=False)
    price_snapshot_run(spark, responses, earlier_manifest, area, run_id=run_id)
    manifest = city_csv.read_manifest(spark, area).where(F.col("run_id") == run_id)
    paths = city_csv.latest_files(manifest, run_id)
    snapshot = city_csv.load_city_csv(spark, paths)
    scope = manifest.select("city_code").distinct()
    root = f"{area.rstrip('/')}/price_table"
    current = versions.read_current(spark, root, schemas.PRICE_TABLE, start_table)
    synced = sync_snapshot(current, snapshot, PRICE_SPEC, now, scope_rows=scope)
    version = versions.publish(synced, root)
    return versions.read_version(spark, root, version, schemas.PRICE_TABLE)
