"""Named queries over a folder of tables.

Each function takes ``(spark, base_dir)``: ``base_dir`` holds the input tables
as ``<name>.parquet`` (responses, feeds, fx_history, price_live, manifest,
shipments, shipment_snapshot).  Defaults follow the daily jobs: the price run
is the greatest run_id not starting with ``fx-``, the rate run the greatest
one starting with it, and ``now`` is 2025-01-01T00:00:00Z.  Queries that write
(rejects, staging, CSV files, table versions) do so in a fresh folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.operators import elements as E
from price_ledger.operators import history as H
from price_ledger.operators import price_history as PH
from price_ledger.operators import price_levels as PL
from price_ledger.operators import price_watch as PW
from price_ledger.operators import prices as P
from price_ledger.operators import product_counts, rate_conflicts
from price_ledger.operators import rate_use as RU
from price_ledger.operators import rates as RT
from price_ledger.operators import rejects as RJ
from price_ledger.operators import snapshot as SN
from price_ledger.plans import price_jobs, rate_jobs
from price_ledger.plans.common import PRICE_SPEC, SHIPMENT_SPEC, latest_run, write_rejects
from price_ledger.sources import archive, changes, city_csv, versions
from price_ledger.sources.responses import latest_responses as _latest_responses
from price_ledger.sources.responses import scan_responses as _scan_responses
from price_ledger.sources.staging import Staging
from price_ledger.sources.tables import read_table, table_path
from price_ledger.streaming import incremental
from price_ledger.streaming import landing_counts as _landing_counts

OBS = RT.OBS_COLUMNS


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _area(spark: SparkSession, name: str) -> str:
    return versions.new_area(spark, name)


# ---------------------------------------------------------------------------
# Responses
# ---------------------------------------------------------------------------

# Reference SQL (DuckDB, tables registered as views under their names) for
# the queries whose result plain SQL can state.

SCAN_RESPONSES_SQL = """
SELECT DISTINCT response_id, run_id, feed, city_code, category_code, url, status, body, fetched_at
FROM responses
WHERE status = 200 AND body IS NOT NULL
"""

LATEST_RESPONSES_SQL = """
SELECT response_id, run_id, feed, city_code, category_code, url, status, body, fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, feed, city_code, category_code
        ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM responses WHERE status = 200 AND body IS NOT NULL)
)
WHERE rn = 1
"""


def scan_responses(spark, base):
    responses = _t(spark, base, "responses")
    write_rejects(RJ.scan_rejects(responses), _area(spark, "scan_responses"))
    return _scan_responses(responses, _staging(spark, "responses"))


def latest_responses(spark, base):
    return _latest_responses(_t(spark, base, "responses"), _staging(spark, "responses"))


def archive_responses(spark, base):
    return archive.archive_responses(
        spark, _t(spark, base, "responses"), f"{_area(spark, 'archive_responses')}/responses"
    )


def select_elements(spark, base):
    responses, feeds = _t(spark, base, "responses"), _t(spark, base, "feeds")
    return E.select_elements(responses, feeds, stage=_staging(spark, "responses"))


# ---------------------------------------------------------------------------
# Price site
# ---------------------------------------------------------------------------

def _staging(spark, name: str) -> Staging:
    return Staging(spark, f"{_area(spark, name)}/stage")


def _site(spark, base, kinds=P.PAGE_KINDS) -> P.SiteExtract:
    return P.extract_site(_t(spark, base, "responses"), _staging(spark, "site"), kinds=kinds)


def form_state(spark, base):
    site = _site(spark, base, ["city_list"])
    write_rejects(site.rejects.where(F.col("stage") == "form_state"), _area(spark, "form_state"))
    return site.forms.select("response_id", "run_id", "input_id", "value")


def city_options(spark, base):
    return _site(spark, base, ["city_list"]).options.select("response_id", "run_id", "pos", "city_code", "city")


def category_links(spark, base):
    site = _site(spark, base, ["category_tree"])
    write_rejects(P.dedupe_rejects(site.rejects.where(F.col("stage") == "category_links")),
                  _area(spark, "category_links"))
    return site.links


def price_rows(spark, base):
    site = _site(spark, base, ["price_list"])
    write_rejects(P.dedupe_rejects(site.rejects.where(F.col("stage") == "price_rows")),
                  _area(spark, "price_rows"))
    return site.rows


def run_cities(spark, base):
    return P.run_cities(_site(spark, base, ["city_list"])).select("run_id", "city_code", "city")


def run_categories(spark, base):
    return P.run_categories(_site(spark, base, ["category_tree"]))


def tag_category(spark, base):
    return P.tag_category(_site(spark, base))


def tag_city(spark, base):
    return P.tag_city(_site(spark, base))


def conform_schema(spark, base):
    accepted, rejects = P.conform_schema(P.tag_city(_site(spark, base)))
    versions.write_attempt(rejects, f"{_area(spark, 'conform_schema')}/rejects")
    return accepted


def _price_observations(spark, base):
    return P.conform_schema(P.tag_city(_site(spark, base)))[0]


def price_history(spark, base):
    return PH.price_history(_price_observations(spark, base))


def city_price_levels(spark, base):
    return PL.city_price_levels(_staging(spark, "prices")(_price_observations(spark, base), "observations"))


def price_index(spark, base):
    return PL.price_index(_staging(spark, "prices")(_price_observations(spark, base), "observations"))


def price_outliers(spark, base, days: int = PW.DAYS, low: float = PW.LOW, high: float = PW.HIGH):
    """Prices far from what the same product cost in the same city in the ``days`` before."""
    return PW.price_outliers(_price_observations(spark, base), days, low, high)


def top_movers(spark, base, k: int = PW.MOVERS):
    """The ``k`` largest price changes of each city since its last run."""
    return PW.top_movers(_staging(spark, "prices")(_price_observations(spark, base), "observations"), k)


def price_summary(spark, base):
    """Prices of each run by city and category, with the totals of every level."""
    return PW.price_summary(_price_observations(spark, base))


def product_sketches(spark, base, first_run: str | None = None, last_run: str | None = None):
    """How many products each city offered over a span of runs, from stored summaries."""
    root = f"{_area(spark, 'product_sketches')}/products"
    product_counts.store_summaries(_price_observations(spark, base), root)
    return product_counts.products_offered(spark, root, first_run, last_run)


def landing_counts(spark, base, window_minutes: int = _landing_counts.WINDOW_MINUTES):
    """Responses landing per feed and window of time, late ones apart."""
    return _landing_counts.landing_counts(
        spark, table_path(base, "responses"), _area(spark, "landing_counts"), window_minutes=window_minutes
    )


def unit_prices(spark, base):
    return PL.unit_prices(_price_observations(spark, base))


def prices_usd(spark, base):
    feeds = _t(spark, base, "feeds")
    observations = _staging(spark, "prices")(_price_observations(spark, base), "observations")
    return RU.prices_usd(observations, daily_quotes(spark, base), _t(spark, base, "fx_history"), feeds)


def price_requests(spark, base):
    return P.price_requests(_site(spark, base))


def missing_pages(spark, base):
    return P.missing_pages(_site(spark, base))


def city_completion(spark, base):
    return P.city_completion(_site(spark, base))


# ---------------------------------------------------------------------------
# Rejects
# ---------------------------------------------------------------------------

def extraction_rejects(spark, base):
    rejects = RJ.all_extraction_rejects(
        _t(spark, base, "responses"), _t(spark, base, "feeds"), _staging(spark, "rejects")
    )
    write_rejects(rejects, _area(spark, "extraction_rejects"))
    return RJ.extraction_rejects(rejects)


def reject_summary(spark, base):
    responses = _t(spark, base, "responses")
    rejects = RJ.all_extraction_rejects(responses, _t(spark, base, "feeds"), _staging(spark, "rejects"))
    return RJ.reject_summary(responses, rejects)


# ---------------------------------------------------------------------------
# Price snapshot and table
# ---------------------------------------------------------------------------

def _price_context(spark, base, run_id):
    responses = _t(spark, base, "responses")
    run_id = run_id or latest_run(responses, rate=False)
    pages = responses.where(F.col("run_id") == run_id)
    return price_jobs.price_run(pages, stage=_staging(spark, "price_run")), run_id


# Price jobs take the latest run unless ``run_id`` names another; ``now`` is the time that a change
# of the price table bears.

def pending_cities(spark, base, run_id: str | None = None):
    responses = _t(spark, base, "responses")
    run_id = run_id or latest_run(responses, rate=False)
    pages = responses.where(F.col("run_id") == run_id)
    cities = P.run_cities(P.extract_site(pages, _staging(spark, "site"), kinds=["city_list"]))
    manifest = _t(spark, base, "manifest").select("run_id", "city_code")
    return cities.join(manifest, ["run_id", "city_code"], "left_anti").select(
        "run_id", "city_code", "city"
    )


def price_snapshot_run(spark, base, run_id: str | None = None):
    return price_jobs.price_snapshot_run(
        spark, _t(spark, base, "responses"), _t(spark, base, "manifest"),
        _area(spark, "price_snapshot_run"), run_id=run_id,
    ).select("run_id", "city_code", "n_rows", "path")


def refresh_city_files(spark, base):
    """Write city files anew that later fetches have overtaken, in every run."""
    return price_jobs.refresh_city_files(
        spark, _t(spark, base, "responses"), _t(spark, base, "manifest"), _area(spark, "refresh_city_files")
    )


def write_city_csv(spark, base, run_id: str | None = None):
    return price_snapshot_run(spark, base, run_id)


def load_city_csv(spark, base, run_id: str | None = None):
    area = _area(spark, "load_city_csv")
    responses = _t(spark, base, "responses")
    run_id = run_id or latest_run(responses, rate=False)
    price_jobs.price_snapshot_run(spark, responses, _t(spark, base, "manifest"), area, run_id=run_id)
    paths = city_csv.latest_files(city_csv.read_manifest(spark, area), run_id)
    return city_csv.load_city_csv(spark, paths)


LIVE_PRICES_SQL = "SELECT * FROM price_live WHERE deleted_at IS NULL"


def live_prices(spark, base, country: str | None = None):
    """Live price rows, of one country if it is given."""
    return _live(_t(spark, base, "price_live"), country)


def _live(table, country):
    live = table.where(F.col("deleted_at").isNull())
    return live if country is None else live.where(F.col("country") == country)


def _price_sync_inputs(spark, base, run_id=None):
    """The price table, the run's snapshot and its finished cities.

    The finished cities and the snapshot are staged: both come from the city
    completion plan, which then runs once for every later step.
    """
    run, run_id = _price_context(spark, base, run_id)
    stage = _staging(spark, "price_sync")
    scope = stage(run.finished_in(run_id), "finished_cities")
    snapshot = stage(run.snapshot(run_id, scope), "snapshot")
    return _t(spark, base, "price_live"), snapshot, scope


def vanished_rows(spark, base, run_id: str | None = None):
    target, snapshot, scope = _price_sync_inputs(spark, base, run_id)
    return SN.vanished(target, snapshot, PRICE_SPEC, scope_rows=scope)


def soft_delete(spark, base, run_id: str | None = None, now=None):
    target, snapshot, scope = _price_sync_inputs(spark, base, run_id)
    return SN.soft_delete(target, snapshot, PRICE_SPEC, now, scope_rows=scope)


def unseen_rows(spark, base, run_id: str | None = None):
    target, snapshot, _ = _price_sync_inputs(spark, base, run_id)
    return SN.unseen(target, snapshot, PRICE_SPEC)


def insert_missing(spark, base, run_id: str | None = None, now=None):
    target, snapshot, _ = _price_sync_inputs(spark, base, run_id)
    return SN.insert_missing(target, snapshot, PRICE_SPEC, now)


def sync_snapshot(spark, base, run_id: str | None = None, now=None):
    target, snapshot, scope = _price_sync_inputs(spark, base, run_id)
    synced = SN.sync_snapshot(target, snapshot, PRICE_SPEC, now, scope_rows=scope)
    root = f"{_area(spark, 'sync_snapshot')}/price_table"
    version = versions.publish(synced, root)
    return versions.read_version(spark, root, version, schemas.PRICE_TABLE)


def version_changes(spark, base, run_id: str | None = None, now=None):
    """The rows that a sync of the price table added and removed, from its published versions."""
    target, snapshot, scope = _price_sync_inputs(spark, base, run_id)
    root = f"{_area(spark, 'version_changes')}/price_table"
    old = versions.publish(target, root)
    start = versions.read_version(spark, root, old, schemas.PRICE_TABLE)
    new = versions.publish(SN.sync_snapshot(start, snapshot, PRICE_SPEC, now, scope_rows=scope), root)
    return changes.version_changes(spark, root, schemas.PRICE_TABLE, old, new)


def snapshot_diff(spark, base, run_id: str | None = None):
    target, snapshot, scope = _price_sync_inputs(spark, base, run_id)
    return SN.snapshot_diff(target, snapshot, PRICE_SPEC, scope_rows=scope)


def price_table_load(spark, base, run_id: str | None = None, now=None):
    return price_jobs.price_table_load(
        spark, _t(spark, base, "responses"), _t(spark, base, "manifest"),
        _t(spark, base, "price_live"), _area(spark, "price_table_load"), run_id=run_id, now=now,
    )


def incremental_prices(spark, base):
    return incremental.incremental_prices(
        spark, table_path(base, "responses"), _t(spark, base, "price_live"),
        _area(spark, "incremental_prices"),
    )


# ---------------------------------------------------------------------------
# Shipments
# ---------------------------------------------------------------------------

# A live Mexican shipment row vanishes when no extract row of its document
# equals it on the compared columns, NULL read as '', 2000-01-01 or true.
_SHIPMENT_VANISHED_CTE = """
vanished AS (
    SELECT t.* FROM shipments t
    WHERE t.deleted_at IS NULL AND t.country = 'MEX' AND NOT EXISTS (
        SELECT 1 FROM shipment_snapshot s
        WHERE s.no = t.no AND s.country = t.country
          AND coalesce(s.transfer_from_code, '') = coalesce(t.transfer_from_code, '')
          AND coalesce(s.transfer_to_code, '') = coalesce(t.transfer_to_code, '')
          AND coalesce(s.receipt_date, DATE '2000-01-01') = coalesce(t.receipt_date, DATE '2000-01-01')
          AND coalesce(s.shipment_date, DATE '2000-01-01') = coalesce(t.shipment_date, DATE '2000-01-01')
          AND coalesce(s.completely_received, true) = coalesce(t.completely_received, true)
          AND coalesce(s.shortcut_dimension, '') = coalesce(t.shortcut_dimension, '')
          AND coalesce(s.status, '') = coalesce(t.status, '')
          AND coalesce(s.shipping_advice, '') = coalesce(t.shipping_advice, '')
    )
)"""

_SHIPMENT_DELETED_CTE = _SHIPMENT_VANISHED_CTE + """,
gone AS (SELECT DISTINCT no, country FROM vanished),
deleted AS (
    SELECT t.no, t.country, t.transfer_from_code, t.transfer_to_code, t.receipt_date,
           t.shipment_date, t.completely_received, t.shortcut_dimension, t.status,
           t.shipping_advice, t.created_at,
           CASE WHEN t.deleted_at IS NULL AND g.no IS NOT NULL
                THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.updated_at END AS updated_at,
           CASE WHEN t.deleted_at IS NULL AND g.no IS NOT NULL
                THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.deleted_at END AS deleted_at
    FROM shipments t LEFT JOIN gone g ON t.no = g.no AND t.country = g.country
)"""

SHIPMENT_VANISHED_SQL = "WITH" + _SHIPMENT_VANISHED_CTE + " SELECT * FROM vanished"

SHIPMENT_SOFT_DELETE_SQL = "WITH" + _SHIPMENT_DELETED_CTE + " SELECT * FROM deleted"

SHIPMENT_UNSEEN_SQL = """
SELECT s.* FROM shipment_snapshot s
WHERE NOT EXISTS (
    SELECT 1 FROM shipments t
    WHERE t.deleted_at IS NULL AND t.no = s.no AND t.country = s.country
      AND t.shipment_date = s.shipment_date)
"""

SHIPMENT_INSERT_MISSING_SQL = """
SELECT * FROM shipments
UNION ALL
SELECT s.*, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00',
       CAST(NULL AS TIMESTAMPTZ)
FROM (""" + SHIPMENT_UNSEEN_SQL + """) s
"""

SHIPMENT_SYNC_SQL = "WITH" + _SHIPMENT_DELETED_CTE + """
SELECT * FROM deleted
UNION ALL
SELECT s.*, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00',
       CAST(NULL AS TIMESTAMPTZ)
FROM shipment_snapshot s
WHERE NOT EXISTS (
    SELECT 1 FROM deleted t
    WHERE t.deleted_at IS NULL AND t.no = s.no AND t.country = s.country
      AND t.shipment_date = s.shipment_date)
"""

LIVE_SHIPMENTS_SQL = "SELECT * FROM shipments WHERE deleted_at IS NULL"


def live_shipments(spark, base, country: str | None = None):
    """Live shipment rows, of one country if it is given."""
    return _live(_t(spark, base, "shipments"), country)


def shipment_vanished(spark, base):
    return SN.vanished(_t(spark, base, "shipments"), _t(spark, base, "shipment_snapshot"), SHIPMENT_SPEC)


def shipment_soft_delete(spark, base):
    return SN.soft_delete(_t(spark, base, "shipments"), _t(spark, base, "shipment_snapshot"), SHIPMENT_SPEC)


def shipment_unseen(spark, base):
    return SN.unseen(_t(spark, base, "shipments"), _t(spark, base, "shipment_snapshot"), SHIPMENT_SPEC)


def shipment_insert_missing(spark, base):
    return SN.insert_missing(
        _t(spark, base, "shipments"), _t(spark, base, "shipment_snapshot"), SHIPMENT_SPEC
    )


def shipment_sync(spark, base):
    synced = SN.sync_snapshot(
        _t(spark, base, "shipments"), _t(spark, base, "shipment_snapshot"), SHIPMENT_SPEC
    )
    root = f"{_area(spark, 'shipment_sync')}/shipments"
    version = versions.publish(synced, root)
    return versions.read_version(spark, root, version, schemas.SHIPMENTS)


# ---------------------------------------------------------------------------
# Rates
# ---------------------------------------------------------------------------

def _rates_by_format(spark, base, fmt):
    obs, rejects = RT.EXTRACTORS[fmt](
        _t(spark, base, "responses"), _t(spark, base, "feeds"), _staging(spark, "rates")
    )
    write_rejects(rejects, _area(spark, f"rates_{fmt}"))
    return obs.select(*OBS)


# JSON feeds: the first element (of the body, or of its conteudo list), a
# plain decimal under value_selector and a YYYY-MM-DD prefix under date_selector.
_JSON_RATES_SQL = """
WITH r AS (
    SELECT DISTINCT response_id, run_id, feed, fetched_at, body
    FROM responses WHERE status = 200 AND body IS NOT NULL
),
x AS (
    SELECT r.response_id, r.run_id, r.feed, r.fetched_at, f.unit, f.reference_currency,
           f.source, f.country, f.value_selector, f.date_selector,
           CASE WHEN json_valid(r.body) THEN {first} END AS first
    FROM r JOIN feeds f ON f.feed = r.feed AND f.format = '{format}'
),
y AS (
    SELECT *,
           json_extract_string(first, '$."' || value_selector || '"') AS v,
           substr(json_extract_string(first, '$."' || date_selector || '"'), 1, 10) AS d
    FROM x WHERE json_type(first) = 'OBJECT'
),
z AS (
    SELECT response_id, run_id, feed, fetched_at,
           TRY_CAST(CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN d END AS DATE)
               AS source_date,
           CASE WHEN regexp_full_match(v, '[0-9]+([.][0-9]+)?') THEN CAST(v AS DOUBLE) END AS value,
           unit, reference_currency, source, country
    FROM y
)
SELECT * FROM z WHERE source_date IS NOT NULL AND value IS NOT NULL
"""

RATES_COL_SQL = _JSON_RATES_SQL.format(
    format="json_array",
    first="CASE WHEN json_type(r.body) = 'ARRAY' THEN json_extract(r.body, '$[0]') END",
)

RATES_BRA_SQL = _JSON_RATES_SQL.format(
    format="json_object",
    first="CASE WHEN json_type(r.body) = 'OBJECT' AND json_type(json_extract(r.body, '$.conteudo')) = 'ARRAY' "
          "THEN json_extract(r.body, '$.conteudo[0]') END",
)


def rates_col(spark, base):
    return _rates_by_format(spark, base, "json_array")


def rates_bra(spark, base):
    return _rates_by_format(spark, base, "json_object")


def rates_per(spark, base):
    return _rates_by_format(spark, base, "html_pair")


def rates_mex(spark, base):
    return _rates_by_format(spark, base, "html_table")


def custom_feed(spark, base):
    feeds = RT.custom_feeds(_t(spark, base, "feeds"))
    obs, rejects = RT.extract_rates(_t(spark, base, "responses"), feeds, stage=_staging(spark, "rates"))
    write_rejects(rejects, _area(spark, "custom_feed"))
    return obs.select(*OBS)


def normalize_rates(spark, base):
    obs, rejects = RT.extract_rates(
        _t(spark, base, "responses"), _t(spark, base, "feeds"), stage=_staging(spark, "rates")
    )
    write_rejects(rejects, _area(spark, "normalize_rates"))
    return obs.select(*OBS)


def _conformed(spark, base, run_id=None):
    responses = _t(spark, base, "responses")
    if run_id is not None:
        responses = responses.where(F.col("run_id") == run_id)
    obs, _ = RT.extract_rates(
        responses, _t(spark, base, "feeds"), stage=_staging(spark, "rates")
    )
    accepted, _ = RT.conform_rates(obs)
    return accepted


def conform_rates(spark, base):
    obs, _ = RT.extract_rates(
        _t(spark, base, "responses"), _t(spark, base, "feeds"), stage=_staging(spark, "rates")
    )
    accepted, rejects = RT.conform_rates(obs)
    write_rejects(rejects, _area(spark, "conform_rates"))
    return accepted


def _staged(spark, base, run_id=None):
    run_id = run_id or latest_run(_t(spark, base, "responses"), rate=True)
    return H.stage_rates(_conformed(spark, base, run_id), run_id)


def stage_rates(spark, base, run_id: str | None = None):
    root = f"{_area(spark, 'stage_rates')}/staging"
    version = versions.publish(_staged(spark, base, run_id), root)
    return versions.read_version(spark, root, version, schemas.RATE_STAGE)


def daily_quotes(spark, base):
    return H.daily_quotes(_conformed(spark, base))


def rate_cross(spark, base):
    return RU.rate_cross(daily_quotes(spark, base))


CURRENT_ROWS_SQL = "SELECT * FROM fx_history WHERE deleted_at IS NULL AND until IS NULL"


def current_rows(spark, base):
    return H.current_rows(_t(spark, base, "fx_history"))


def changed_rates(spark, base, run_id: str | None = None):
    return H.changed_rates(_t(spark, base, "fx_history"), _staged(spark, base, run_id))


def new_series(spark, base, run_id: str | None = None):
    return H.new_series(_t(spark, base, "fx_history"), _staged(spark, base, run_id))


def close_versions(spark, base, run_id: str | None = None, **merge):
    """``merge``: ``now`` and ``protected_sources``, as in :func:`merge_rates`."""
    return H.close_versions(_t(spark, base, "fx_history"), _staged(spark, base, run_id), **merge)


def open_versions(spark, base, run_id: str | None = None):
    return H.open_versions(_t(spark, base, "fx_history"), _staged(spark, base, run_id))


def merge_rates(spark, base, run_id: str | None = None, now=None, protected_sources=H.DEFAULT_PROTECTED):
    """Merge a run (the latest, unless given) into the history, as of ``now``."""
    merged = H.merge_rates(
        _t(spark, base, "fx_history"), _staged(spark, base, run_id), now=now, protected_sources=protected_sources
    )
    root = f"{_area(spark, 'merge_rates')}/history"
    version = versions.publish(merged, root)
    return versions.read_version(spark, root, version, schemas.RATE_HISTORY)


def merge_rates_series_scope(spark, base, run_id: str | None = None, **merge):
    """``merge``: ``now`` and ``protected_sources``, as in :func:`merge_rates`."""
    return H.merge_rates(_t(spark, base, "fx_history"), _staged(spark, base, run_id), close_scope="series", **merge)


def rate_history(spark, base):
    return H.rate_history(_conformed(spark, base))


HISTORY_VALIDATION_SQL = """
SELECT 'several_open' AS kind, country, unit, reference_currency, source,
       CAST(NULL AS DATE) AS since, count(*) AS n
FROM fx_history
WHERE deleted_at IS NULL AND until IS NULL
  AND country IS NOT NULL AND unit IS NOT NULL AND reference_currency IS NOT NULL
  AND source IS NOT NULL
GROUP BY country, unit, reference_currency, source
HAVING count(*) >= 2
UNION ALL
SELECT 'until_before_since', country, unit, reference_currency, source, since, 1
FROM fx_history WHERE deleted_at IS NULL AND until < since
UNION ALL
SELECT 'null_series', country, unit, reference_currency, source, since, 1
FROM fx_history
WHERE deleted_at IS NULL
  AND (country IS NULL OR unit IS NULL OR reference_currency IS NULL OR source IS NULL)
"""


def history_validation(spark, base):
    return H.history_validation(_t(spark, base, "fx_history"))


PUBLISH_TABLE_SQL = "SELECT * FROM fx_history"


def publish_table(spark, base):
    root = f"{_area(spark, 'publish_table')}/fx_history"
    version = versions.publish(_t(spark, base, "fx_history"), root)
    return versions.read_version(spark, root, version, schemas.RATE_HISTORY)


def daily_rate_load(spark, base, run_id: str | None = None, **merge):
    """``merge``: ``now`` and ``protected_sources``, as in :func:`merge_rates`."""
    return rate_jobs.daily_rate_load(
        spark, _t(spark, base, "responses"), _t(spark, base, "feeds"),
        _t(spark, base, "fx_history"), _area(spark, "daily_rate_load"), run_id=run_id, **merge,
    )


def catch_up_rates(spark, base):
    return rate_jobs.catch_up_rates(
        spark, _t(spark, base, "responses"), _t(spark, base, "feeds"),
        _t(spark, base, "fx_history"), _area(spark, "catch_up_rates"),
    )


def rate_calendar(spark, base):
    """One rate per series and calendar day, up to the day of the latest rate run."""
    run = latest_run(_t(spark, base, "responses"), rate=True)
    return RU.rate_calendar(catch_up_rates(spark, base), run and dt.date.fromisoformat(run[3:13]))


def interval_conflicts(spark, base):
    """Pairs of history rows that give one series two rates for the same day."""
    return rate_conflicts.interval_conflicts(catch_up_rates(spark, base))


def incremental_rates(spark, base):
    return incremental.incremental_rates(
        spark, table_path(base, "responses"), _t(spark, base, "feeds"),
        _t(spark, base, "fx_history"), _area(spark, "incremental_rates"),
    )
