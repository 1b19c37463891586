"""Price-site extraction: city lists, category trees and price lists.

One parse per page type produces four small tables (:class:`SiteExtract`):
page metadata, city options, category links and price rows, plus rejects.
Every later step (the city's category tree, tagging, completion, requests)
is a join or aggregation over those tables, so the bodies are parsed once and
never shuffled.  Copies of a response (same ``response_id``) collapse in the
keyed aggregations, whose keys always include ``response_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_ledger.functions.html import Selector
from price_ledger.functions.text import plain_decimal, strip_spaces, strip_unicode
from price_ledger.operators.elements import PAGE, parse_pages
from price_ledger.sources.responses import counted, latest_per
from price_ledger.sources.staging import IN_PLAN, Stage

FORM_STATE_IDS = ("__VIEWSTATE", "__VIEWSTATEGENERATOR", "__EVENTVALIDATION")
PRICE_PAGE_URL = "https://precios.example.invalid/canasta/listaProdArbol.aspx?codigo="
DEFAULT_COUNTRY = "MEX"
PAGE_COLUMNS = ["response_id", "run_id", "feed", "city_code", "category_code", "fetched_at"]
REJECT_COLUMNS = [
    "response_id", "run_id", "feed", "city_code", "category_code", "stage", "pos", "reason", "n",
]
# Widths of the price staging schema, in characters.
PRICE_WIDTHS = {
    "country": 10,
    "city_code": 15,
    "city": 50,
    "category_code": 15,
    "category": 100,
    "name": 500,
}


def _reject(df: DataFrame, stage: str, reason: Column, pos: Column | None = None,
            n: Column | None = None) -> DataFrame:
    return df.select(
        "response_id", "run_id", "feed", "city_code", "category_code",
        F.lit(stage).alias("stage"),
        (pos if pos is not None else F.lit(None)).cast("int").alias("pos"),
        reason.alias("reason"),
        (n if n is not None else F.lit(1)).cast("int").alias("n"),
    )


def dedupe_rejects(rejects: DataFrame) -> DataFrame:
    """One reject per (response, stage, element): copies of a response count once."""
    return rejects.dropDuplicates(["response_id", "stage", "pos"])


# ---------------------------------------------------------------------------
# Per page type
# ---------------------------------------------------------------------------

SITE_SELECTORS = (
    Selector("input", "input"),
    Selector("option", "option"),
    Selector("cell", "td", token="textos_nodos", capture=("a",), require="a"),
    Selector("row", "tr", token="textos_tablas", capture=("td",)),
)
# Which selector applies to which page type.
SELECTOR_FEED = {"input": "city_list", "option": "city_list", "cell": "category_tree", "row": "price_list"}
ELEMENT_KEEP = ["response_id", "run_id", "feed", "city_code", "category_code", "fetched_at"]


def parse_site(site_pages: DataFrame, stage: Stage = IN_PLAN) -> DataFrame:
    """One parse of every counted price-site page, all page types at once.

    Output: the page columns, ``sel`` (input, option, cell, row), ``pos``,
    ``attrs``, ``text`` and ``children``; each selector kept only on its page
    type.  Row and cell texts are dropped (their cells and links carry them).
    Each page has a row of its own too, so its body need not be read for the page list.
    """
    parsed = parse_pages(site_pages, SITE_SELECTORS, keep=ELEMENT_KEEP, page_rows=True)
    applies = F.col("sel") == PAGE
    for sel, feed in SELECTOR_FEED.items():
        applies = applies | (F.col("sel") == sel) & (F.col("feed") == feed)
    compact = parsed.where(applies).select(
        *ELEMENT_KEEP, "sel", "pos",
        F.when(F.col("sel").isin("input", "option"), F.col("attrs")).alias("attrs"),
        F.when(F.col("sel") == "option", F.col("text")).alias("text"),
        F.when(F.col("sel") == "cell", F.slice("children", 1, 1))
        .when(F.col("sel") == "row", F.col("children")).alias("children"),
    )
    return stage(compact, "site_elements")


def _elements(pages: DataFrame, parsed: DataFrame | None, sel: str) -> DataFrame:
    parsed = parsed if parsed is not None else parse_site(pages)
    return parsed.where(F.col("sel") == sel)


def form_state(city_pages: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Hidden form-state values of city-list pages, and one reject per page missing any.

    ``city_pages``: counted city_list responses; ``parsed``: their
    :func:`parse_site` output, parsed here when not given.
    """
    inputs = _elements(city_pages, parsed, "input")
    found = (
        inputs.where(F.col("attrs")["id"].isin(list(FORM_STATE_IDS)))
        .groupBy("response_id", "run_id", F.col("attrs")["id"].alias("input_id"))
        .agg(F.min_by(F.col("attrs")["value"], F.col("pos")).alias("value"))
    )
    have = found.groupBy("response_id").agg(F.collect_set("input_id").alias("_have"))
    pages = city_pages.select(*PAGE_COLUMNS).dropDuplicates(["response_id"])
    missing = (
        pages.join(have, "response_id", "left")
        .withColumn(
            "_missing",
            F.array_except(
                F.array(*[F.lit(i) for i in FORM_STATE_IDS]),
                F.coalesce(F.col("_have"), F.array().cast("array<string>")),
            ),
        )
        .where(F.size("_missing") > 0)
    )
    rejects = _reject(
        missing, "form_state",
        F.concat(F.lit("missing form state: "), F.array_join("_missing", ", ")),
        n=F.size("_missing"),
    )
    return found, rejects


def city_options(city_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Cities offered by each city-list page (all options but the page's first)."""
    options = _elements(city_pages, parsed, "option")
    return (
        options.where(F.col("pos") > 0)
        .groupBy("response_id", "run_id", F.col("attrs")["value"].alias("city_code"))
        .agg(
            F.min("pos").alias("pos"),
            F.max_by("text", "pos").alias("city"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .select("response_id", "run_id", "pos", "city_code", "city", "fetched_at")
    )


_FIRST_CODIGO = "(?s)^(?:(?!codigo=).)*codigo=([0-9]*)"


def category_links(tree_pages: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Category codes and labels linked from category-tree pages, and link rejects."""
    cells = _elements(tree_pages, parsed, "cell")
    link = F.get(F.col("children"), 0)
    href = link["attrs"]["href"]
    code = F.nullif(F.regexp_extract(F.coalesce(href, F.lit("")), _FIRST_CODIGO, 1), F.lit(""))
    links = cells.select(
        "response_id", "run_id", "feed", "city_code", "category_code", "pos",
        code.alias("code"), strip_spaces(link["text"]).alias("category"),
    )
    accepted = (
        links.where(F.col("code").isNotNull())
        .groupBy("response_id", "run_id", "city_code", F.col("code").alias("category_code"))
        .agg(F.min("pos").alias("pos"), F.max_by("category", "pos").alias("category"))
        .select("response_id", "run_id", "city_code", "pos", "category_code", "category")
    )
    rejects = _reject(
        links.where(F.col("code").isNull()), "category_links",
        F.lit("link without codigo= digits"), pos=F.col("pos"),
    )
    return accepted, rejects


def price_rows(price_pages: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Product names and prices of price-list pages, and one reject per unusable row."""
    rows = _elements(price_pages, parsed, "row")
    cells = F.transform("children", lambda c: c["text"])
    n = F.size("children")
    last = F.try_element_at(F.col("_cells"), F.lit(-1))
    cleaned = strip_unicode(F.translate(last, "$,", ""))
    parsed_rows = rows.select(
        "response_id", "run_id", "feed", "city_code", "category_code", "pos",
        cells.alias("_cells"), n.alias("_n"),
    ).select(
        "*",
        plain_decimal(cleaned).alias("price"),
        strip_unicode(F.try_element_at(F.col("_cells"), F.lit(-2))).alias("name"),
    )
    bad = (
        F.when(F.col("_n") < 2, F.lit("row with under two cells"))
        .when(F.col("price").isNull(), F.concat(F.lit("price not a number: "), F.coalesce(last, F.lit(""))))
    )
    checked = parsed_rows.withColumn("_bad", bad).drop("_cells")
    accepted = (
        checked.where(F.col("_bad").isNull())
        .groupBy("response_id", "run_id", "city_code", "category_code", "name")
        .agg(F.min("pos").alias("pos"), F.max_by("price", "pos").alias("price"))
        .select("response_id", "run_id", "city_code", "category_code", "pos", "name", "price")
    )
    rejects = _reject(
        checked.where(F.col("_bad").isNotNull()), "price_rows", F.col("_bad"), pos=F.col("pos")
    )
    return accepted, rejects


# ---------------------------------------------------------------------------
# The whole site
# ---------------------------------------------------------------------------

@dataclass
class SiteExtract:
    """Small tables extracted from the price site's pages.

    pages:   metadata of counted pages (no body), one row per landed row.
    options: city_options rows (with fetched_at).
    links:   category_links rows.
    rows:    price_rows rows.
    forms:   form_state rows.
    rejects: form_state, category_links and price_rows rejects.
    """

    pages: DataFrame
    options: DataFrame
    links: DataFrame
    rows: DataFrame
    forms: DataFrame
    rejects: DataFrame
    stage: Stage = IN_PLAN
    memo: dict = field(default_factory=dict, repr=False)

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from the extract (winning pages, cities, tags).

        Within one query plan Spark reuses identical exchanges by itself; a job
        that reads these tables from several actions passes a ``stage`` so that
        each is computed once and read back.
        """
        if name not in self.memo:
            self.memo[name] = self.stage(build(), name)
        return self.memo[name]


PAGE_KINDS = ("city_list", "category_tree", "price_list")


def extract_site(responses: DataFrame, stage: Stage = IN_PLAN,
                 stage_derived: bool = False, kinds: tuple[str, ...] = PAGE_KINDS) -> SiteExtract:
    """Parse every counted page of the listed ``kinds`` once.

    Pages of other kinds are not read; the tables made from them are then empty.

    With a ``stage`` (see :mod:`price_ledger.sources.staging`), each parse
    output is written once and every table below reads the staged copy;
    ``stage_derived`` stages the derived tables too (for multi-action jobs).
    """
    site_pages = counted(responses, list(kinds))
    parsed = parse_site(site_pages, stage)
    pages = parsed.where(F.col("sel") == PAGE).select(*PAGE_COLUMNS)
    city_pages = pages.where(F.col("feed") == "city_list")
    forms, form_rejects = form_state(city_pages, parsed)
    links, link_rejects = category_links(site_pages, parsed)
    rows, row_rejects = price_rows(site_pages, parsed)
    rejects = form_rejects.unionByName(link_rejects).unionByName(row_rejects)
    return SiteExtract(pages, city_options(city_pages, parsed), links, rows, forms, rejects,
                       stage if stage_derived else IN_PLAN)


def winning_pages(site: SiteExtract, feed: str, keys: list[str]) -> DataFrame:
    """The counted page that counts per key: latest fetched_at, then larger response_id."""
    pages = site.pages.where(F.col("feed") == feed).select(*keys, "response_id", "fetched_at")
    return latest_per(pages, keys, ["response_id", "fetched_at"])


def run_cities(site: SiteExtract) -> DataFrame:
    """One row per (run_id, city_code): the name from the latest city-list page."""
    return site.derived("run_cities", lambda: latest_per(
        site.options.select("run_id", "city_code", "city", "fetched_at", "response_id"),
        ["run_id", "city_code"], ["city"],
    ))


def city_trees(site: SiteExtract) -> DataFrame:
    """The counted category tree of each (run_id, city_code)."""
    return site.derived("city_trees", lambda: winning_pages(
        site, "category_tree", ["run_id", "city_code"]
    ).select("run_id", "city_code", F.col("response_id").alias("tree_id")))


def run_categories(site: SiteExtract) -> DataFrame:
    """Categories of each city's counted category tree, with label and position."""
    return site.derived("run_categories", lambda: site.links.join(
        city_trees(site).withColumnRenamed("tree_id", "response_id"),
        ["response_id", "run_id", "city_code"], "inner",
    ).select("run_id", "city_code", "category_code", "category", "pos"))


def category_pages(site: SiteExtract) -> DataFrame:
    """The counted price page of each (run_id, city_code, category_code)."""
    return site.derived("category_pages", lambda: winning_pages(
        site, "price_list", ["run_id", "city_code", "category_code"]
    ).select("run_id", "city_code", "category_code", F.col("response_id").alias("page_id")))


def tag_category(site: SiteExtract) -> DataFrame:
    """Price rows of each counted price page, labelled by the city's category tree."""
    rows = site.rows.join(
        category_pages(site).withColumnRenamed("page_id", "response_id"),
        ["response_id", "run_id", "city_code", "category_code"], "inner",
    )
    return rows.join(
        run_categories(site).select("run_id", "city_code", "category_code", "category"),
        ["run_id", "city_code", "category_code"], "inner",
    ).select("run_id", "city_code", "category_code", "category", "name", "price")


def tag_city(site: SiteExtract, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """End-to-end price observations: country, city, category, product and price."""
    return site.derived(f"tag_city_{country}", lambda: tag_category(site).join(
        run_cities(site), ["run_id", "city_code"], "inner"
    ).select(
        F.lit(country).alias("country"), "city_code", "city", "category_code", "category",
        "name", "price", "run_id",
    ))


def conform_schema(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hold price observations to the staging types and widths.

    Returns (accepted, rejects); rejects carry run_id, city_code, category_code,
    name and a reason.
    """
    reason = None
    for column, width in PRICE_WIDTHS.items():
        check = (
            F.when(F.col(column).isNull(), F.lit(f"{column} is null"))
            .when(F.length(column) > width, F.lit(f"{column} longer than {width}"))
        )
        reason = check if reason is None else F.coalesce(reason, check)
    price_check = F.when(
        F.col("price").isNull() | F.isnan("price") | (F.abs("price") == float("inf")),
        F.lit("price missing or not finite"),
    )
    reason = F.coalesce(reason, price_check)
    checked = observations.withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "run_id", "city_code", "category_code", "name", F.col("_reason").alias("reason")
    )
    return accepted, rejects


def price_requests(site: SiteExtract) -> DataFrame:
    """Price-page requests each run's city trees call for, and whether each landed."""
    cats = run_categories(site).join(
        run_cities(site).select("run_id", "city_code"), ["run_id", "city_code"], "left_semi"
    )
    landed = category_pages(site).select(
        "run_id", "city_code", "category_code", F.lit(True).alias("_landed")
    )
    return cats.join(landed, ["run_id", "city_code", "category_code"], "left").select(
        "run_id", "city_code", "category_code",
        F.concat("city_code", F.lit("0")).alias("municipality"),
        F.concat(F.lit(PRICE_PAGE_URL), "category_code").alias("url"),
        F.coalesce("_landed", F.lit(False)).alias("landed"),
    )


def missing_pages(site: SiteExtract) -> DataFrame:
    """Price pages that a run's category trees call for but that never landed usable.

    A city of the run without a counted tree gives one row with a NULL category.
    """
    cities = run_cities(site).select("run_id", "city_code")
    no_tree = cities.join(city_trees(site), ["run_id", "city_code"], "left_anti").select(
        "run_id", "city_code", F.lit(None).cast("string").alias("category_code")
    )
    wanted = run_categories(site).join(cities, ["run_id", "city_code"], "left_semi")
    unlanded = wanted.join(
        category_pages(site), ["run_id", "city_code", "category_code"], "left_anti"
    ).select("run_id", "city_code", "category_code")
    return no_tree.unionByName(unlanded)


def city_completion(site: SiteExtract, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per run and city: categories, landed pages, rejects and whether it is finished."""
    cities = run_cities(site).select("run_id", "city_code")
    trees = city_trees(site)
    cats = run_categories(site).select("run_id", "city_code", "category_code")
    pages = category_pages(site)
    per_cat = cats.join(pages, ["run_id", "city_code", "category_code"], "left")
    rejects = dedupe_rejects(site.rejects)
    page_rejects = (
        per_cat.join(
            rejects.where(F.col("stage") == "price_rows").groupBy("response_id")
            .agg(F.sum("n").alias("_r")).withColumnRenamed("response_id", "page_id"),
            "page_id", "inner",
        )
        .groupBy("run_id", "city_code").agg(F.sum("_r").alias("_page_rejects"))
    )
    tree_rejects = (
        trees.join(
            rejects.where(F.col("stage") == "category_links").groupBy("response_id")
            .agg(F.sum("n").alias("_r")).withColumnRenamed("response_id", "tree_id"),
            "tree_id", "inner",
        )
        .groupBy("run_id", "city_code").agg(F.sum("_r").alias("_tree_rejects"))
    )
    _, conform_rejects = conform_schema(tag_city(site, country))
    row_rejects = conform_rejects.groupBy("run_id", "city_code").agg(
        F.count(F.lit(1)).alias("_conform_rejects")
    )
    counts = per_cat.groupBy("run_id", "city_code").agg(
        F.count(F.lit(1)).alias("_cats"), F.count("page_id").alias("_pages")
    )
    out = (
        cities.join(trees, ["run_id", "city_code"], "left")
        .join(counts, ["run_id", "city_code"], "left")
        .join(page_rejects, ["run_id", "city_code"], "left")
        .join(tree_rejects, ["run_id", "city_code"], "left")
        .join(row_rejects, ["run_id", "city_code"], "left")
    )
    has_tree = F.col("tree_id").isNotNull()
    n_categories = F.when(has_tree, F.coalesce("_cats", F.lit(0))).cast("bigint")
    n_pages = F.when(has_tree, F.coalesce("_pages", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    n_rejects = (
        F.coalesce("_page_rejects", F.lit(0))
        + F.when(has_tree, F.coalesce("_tree_rejects", F.lit(0))).otherwise(F.lit(0))
        + F.coalesce("_conform_rejects", F.lit(0))
    ).cast("bigint")
    return out.select(
        "run_id", "city_code", n_categories.alias("n_categories"), n_pages.alias("n_pages"),
        n_rejects.alias("n_rejects"),
        (has_tree & (n_pages == n_categories) & (n_rejects == 0)).alias("finished"),
    )


def finished_cities(site: SiteExtract, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return city_completion(site, country).where("finished").select("run_id", "city_code")
