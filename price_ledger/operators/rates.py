"""Rate extraction: every feed's responses to one common observation record.

A feed is specified by a ``feeds`` row: its format (``json_array``,
``json_object``, ``html_pair``, ``html_table``), selectors, separators and the
constants of the record (unit, reference currency, source, country).  The
extraction is driven by that row, joined to each response, so adding a feed
of a known format needs no code.

JSON bodies are read on the JVM with ``from_json``; HTML bodies go through the
single Arrow parse pass and the choice of elements (class equality, class
token, position) is made back on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.functions.html import Selector
from price_ledger.functions.text import (
    day_month_name_year,
    dmy_date,
    finite,
    grouped_decimal,
    has_class_token,
    plain_decimal,
    remove_unicode_space,
    ymd_prefix_date,
)
from price_ledger.operators.elements import parse_pages
from price_ledger.sources.responses import counted
from price_ledger.sources.staging import IN_PLAN, Stage

FORMATS = ("json_array", "json_object", "html_pair", "html_table")
# Feeds that have their own extractor in code in the original pipeline; every
# other feeds row is one added by specification only.
BUILT_IN_FEEDS = ("COL", "BRA", "PER", "MEX")
OBS_COLUMNS = [
    "response_id", "run_id", "feed", "fetched_at", "source_date", "value",
    "unit", "reference_currency", "source", "country",
]
FEED_COLUMNS = [
    "feed", "format", "value_selector", "date_selector", "decimal_sep", "group_sep",
    "unit", "reference_currency", "source", "country",
]
META = ["response_id", "run_id", "feed", "fetched_at"]
# Bodies must be standard JSON: no NaN/Infinity tokens, no single-quoted strings.


def rate_responses(responses: DataFrame, feeds: DataFrame, formats=FORMATS) -> DataFrame:
    """Counted responses of the feeds of ``formats``, each with its feed's specification."""
    spec = feeds.where(F.col("format").isin(list(formats))).select(*FEED_COLUMNS)
    return counted(responses).join(spec, "feed", "inner")


def _finish(extracted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split per-response results into observations and rejects (one per response_id)."""
    reason = (
        F.when(F.col("_note").isNotNull(), F.col("_note"))
        .when(F.col("value").isNull() & F.col("source_date").isNull(), F.lit("no value and no date"))
        .when(F.col("value").isNull(), F.lit("no value"))
        .when(F.col("source_date").isNull(), F.lit("no date"))
    )
    checked = extracted.withColumn("_reason", reason)
    obs = checked.where(F.col("_reason").isNull()).select(*OBS_COLUMNS).dropDuplicates(["response_id"])
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "response_id", "run_id", "feed",
        F.lit(None).cast("string").alias("city_code"),
        F.lit(None).cast("string").alias("category_code"),
        F.lit("rates").alias("stage"), F.lit(None).cast("int").alias("pos"),
        F.col("_reason").alias("reason"), F.lit(1).alias("n"),
    ).dropDuplicates(["response_id"])
    return obs, rejects


def _constants():
    return [F.col(c) for c in ("unit", "reference_currency", "source", "country")]


def _json_part(base: DataFrame) -> DataFrame:
    """JSON feeds, on the JVM.

    json_array: the body's first element, with the value as a string;
    json_object: the first entry of its ``conteudo`` list, with the value as a
    number or a string.  Later elements do not matter.  value: a plain decimal
    under value_selector; date: the YYYY-MM-DD prefix of the string under
    date_selector, whatever time or offset follows.
    """
    is_array = F.col("format") == "json_array"
    # Inside brackets, text after the JSON value makes a second element or no JSON at all.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    body = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
    listed = base.select(
        *META, *_constants(), "format", "value_selector", "date_selector",
        F.when(is_array, F.try_variant_get(body, "$", "array<variant>"))
        .otherwise(F.try_variant_get(body, "$.conteudo", "array<variant>")).alias("_list"),
    )
    first = F.try_variant_get(F.get("_list", F.lit(0)), "$", "map<string,variant>")
    note = (
        F.when(F.col("_list").isNull() & is_array, F.lit("body is not a JSON array"))
        .when(F.col("_list").isNull(), F.lit("no conteudo array"))
        .when(F.size("_list") == 0, F.lit("empty list"))
    )
    value = F.try_element_at(first, F.col("value_selector"))
    date = F.try_element_at(first, F.col("date_selector"))
    kind = F.schema_of_variant(value)
    printed = plain_decimal(F.when(kind == "STRING", F.try_variant_get(value, "$", "string")))
    # JSON numbers may have an exponent, which printed ones may not.
    number = F.when(
        ~is_array & kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double")
    )
    return listed.select(
        *META, *_constants(),
        F.coalesce(printed, F.when(finite(number), number)).alias("value"),
        ymd_prefix_date(F.try_variant_get(date, "$", "string")).alias("source_date"),
        note.alias("_note"),
    )


def _html_part(base: DataFrame, stage: Stage) -> DataFrame:
    """HTML feeds: one parse of every page, then the choice of elements on the JVM.

    html_pair: the first div whose whole class equals value_selector holds
    '1 REF = NUMBER UNIT' (the first token after '='); the first div whose class
    equals date_selector holds a 'D MON YYYY' date.
    html_table: the first div carrying the class token value_selector holds
    D/M/YYYY; the first div inside the fifth td carrying the token
    value_selector holds the number.
    """
    selectors = [Selector("div", "div"), Selector("td", "td", capture=("div",))]
    constants = [*META, *FEED_COLUMNS[1:]]
    # A page without elements has its own row, so that it is rejected rather than lost.
    parsed = parse_pages(base, selectors, keep=constants, page_rows=True)
    elements = stage(parsed.select(
        *constants, "sel", "pos",
        F.col("attrs")["class"].alias("class"), F.col("text"),
        F.get(F.col("children"), 0)["text"].alias("div_text"),
    ), "rate_html_elements")
    div = F.col("sel") == "div"
    td = F.col("sel") == "td"
    cls = F.col("class")
    pair_value = div & (cls == F.col("value_selector"))
    pair_date = div & (cls == F.col("date_selector"))
    table_date = div & has_class_token(cls, F.col("value_selector"))
    table_value = td & has_class_token(cls, F.col("value_selector"))
    picked = elements.groupBy(*constants).agg(
        F.min_by(F.when(pair_value, F.col("text")), F.when(pair_value, F.col("pos"))).alias("_pv"),
        F.min_by(F.when(pair_date, F.col("text")), F.when(pair_date, F.col("pos"))).alias("_pd"),
        F.min_by(F.when(table_date, F.col("text")), F.when(table_date, F.col("pos"))).alias("_td"),
        # collect_set: copies of a response give equal (pos, text) pairs.
        F.try_element_at(
            F.array_sort(F.collect_set(F.when(table_value, F.struct("pos", "div_text")))), F.lit(5)
        )["div_text"].alias("_tv"),
    )
    is_pair = F.col("format") == "html_pair"
    token = F.nullif(F.regexp_extract(F.col("_pv"), "^[^=]*=(?U)\\s*(\\S+)", 1), F.lit(""))
    value_text = F.when(is_pair, token).otherwise(remove_unicode_space(F.col("_tv")))
    return picked.select(
        *META, *_constants(),
        grouped_decimal(value_text, F.col("decimal_sep"), F.col("group_sep")).alias("value"),
        F.when(is_pair, day_month_name_year(F.col("_pd")))
        .otherwise(dmy_date(remove_unicode_space(F.col("_td")))).alias("source_date"),
        F.lit(None).cast("string").alias("_note"),
    )


def extract_rates(responses: DataFrame, feeds: DataFrame, formats=FORMATS,
                  stage: Stage = IN_PLAN) -> tuple[DataFrame, DataFrame]:
    """Observations and rejects of every counted response of a ``feeds`` feed.

    Each response is extracted by the rules of its feed's format; the
    per-response results are staged once, so that observations and rejects
    come from one extraction.
    """
    formats = list(formats)
    base = rate_responses(responses, feeds, formats)
    parts = []
    json_formats = [f for f in formats if f.startswith("json")]
    html_formats = [f for f in formats if f.startswith("html")]
    if json_formats:
        parts.append(_json_part(base.where(F.col("format").isin(json_formats))))
    if html_formats:
        parts.append(_html_part(base.where(F.col("format").isin(html_formats)), stage))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _finish(stage(out, "rates_extracted"))


def json_array_rates(responses, feeds, stage: Stage = IN_PLAN):
    """Rates of ``json_array`` feeds."""
    return extract_rates(responses, feeds, ["json_array"], stage)


def json_object_rates(responses, feeds, stage: Stage = IN_PLAN):
    """Rates of ``json_object`` feeds."""
    return extract_rates(responses, feeds, ["json_object"], stage)


def html_pair_rates(responses, feeds, stage: Stage = IN_PLAN):
    """Rates of ``html_pair`` feeds."""
    return extract_rates(responses, feeds, ["html_pair"], stage)


def html_table_rates(responses, feeds, stage: Stage = IN_PLAN):
    """Rates of ``html_table`` feeds."""
    return extract_rates(responses, feeds, ["html_table"], stage)


EXTRACTORS = {
    "json_array": json_array_rates,
    "json_object": json_object_rates,
    "html_pair": html_pair_rates,
    "html_table": html_table_rates,
}


def custom_feeds(feeds: DataFrame) -> DataFrame:
    """The feeds added by specification only."""
    return feeds.where(~F.col("feed").isin(list(BUILT_IN_FEEDS)))


# Widths of the rate staging schema, in characters.
RATE_WIDTHS = {"unit": 5, "reference_currency": 5, "country": 5}


def conform_rates(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hold observations to the staging types and widths; (accepted, rejects)."""
    reason = (
        F.when(F.col("source_date").isNull(), F.lit("source_date is null"))
        .when(F.col("value").isNull(), F.lit("value is null"))
        .when(F.isnan("value") | (F.abs("value") == float("inf")), F.lit("value not finite"))
    )
    for column, width in RATE_WIDTHS.items():
        reason = reason.when(F.col(column).isNull(), F.lit(f"{column} is null")).when(
            F.length(column) > width, F.lit(f"{column} longer than {width}")
        )
    checked = obs.withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull()).select(*OBS_COLUMNS)
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "response_id", "run_id", "feed",
        F.lit(None).cast("string").alias("city_code"),
        F.lit(None).cast("string").alias("category_code"),
        F.lit("conform_rates").alias("stage"), F.lit(None).cast("int").alias("pos"),
        F.col("_reason").alias("reason"), F.lit(1).alias("n"),
    )
    return accepted, rejects
