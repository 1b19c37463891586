"""Using the rates: sources side by side, one rate per calendar day, and prices in US dollars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_ledger.operators.history import is_live
from price_ledger.schemas import PAIR, SERIES


def rate_cross(quotes: DataFrame) -> DataFrame:
    """Each source's rate of a currency pair per quoted date, and the spread between them."""
    return quotes.groupBy(*PAIR, "source_date").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "value"))).alias("rates"),
        (F.max("value") - F.min("value")).alias("spread"),
    )


def rate_calendar(history: DataFrame, last_day: dt.date | None) -> DataFrame:
    """The rate of each series on every calendar day, from its earliest ``since`` to ``last_day``.

    Live history rows with a whole series, a ``since`` and a finite value hold from ``since`` until
    the day before ``until``.  Of several on one day the latest ``since`` counts, then the greater
    value.  Days on which none holds have a NULL rate; no earlier one is carried on.
    """
    usable = is_live() & (F.abs("value") < float("inf")) & (F.col("since") <= F.lit(last_day).cast("date"))
    for column in SERIES:
        usable &= F.col(column).isNotNull()
    rows = history.where(usable).groupBy(*SERIES, "since", "until").agg(F.max("value").alias("value"))
    last = F.lit(last_day).cast("date")
    until = F.least(F.date_sub("until", 1), last)  # without an end it holds to the last day
    held = rows.where(F.col("since") <= until).select(
        *SERIES, F.explode(F.sequence("since", until)).alias("day"), F.struct("since", "value").alias("rate")
    )
    days = rows.groupBy(*SERIES).agg(F.min("since").alias("first")).select(
        *SERIES, F.explode(F.sequence("first", last)).alias("day"), F.lit(None).cast("struct<since:date,value:double>").alias("rate")
    )
    return held.unionByName(days).groupBy(*SERIES, "day").agg(F.max("rate").alias("rate")).select(
        *SERIES, "day", "rate.value", "rate.since"
    )


def price_series(feeds: DataFrame) -> DataFrame:
    """The rate series that converts a country's prices: that of the feed named like the country."""
    return feeds.select(F.col("feed").alias("_prices_of"), *SERIES)


def prices_usd(observations: DataFrame, quotes: DataFrame, history: DataFrame, feeds: DataFrame) -> DataFrame:
    """Price observations with the dollar rate known for the day of their run.

    The rate is the latest dated on or before that day, from the daily quotes or the live rate
    history.  On one date a quote goes before history, then the greater value.  The search runs
    over one row per country and date, never over the observations.
    """
    known = quotes.select(*SERIES, F.col("source_date").alias("_day"), F.lit(1).alias("_quote"), "value").unionByName(
        history.where(is_live()).select(*SERIES, F.col("since").alias("_day"), F.lit(0).alias("_quote"), "value")
    )
    usable = F.col("_day").isNotNull() & (F.col("value") > 0) & (F.col("value") < float("inf"))
    dated = (
        known.where(usable).join(price_series(feeds), SERIES)
        .groupBy(F.col("_prices_of").alias("country"), "_day")
        .agg(F.max(F.struct("_quote", "value"))["value"].alias("_rate"))
    )
    prices = observations.withColumn("_day", F.substring("run_id", 1, 10).try_cast("date"))
    until_now = Window.partitionBy("country").orderBy("_day")
    rates = (
        prices.select("country", "_day").distinct().join(dated, ["country", "_day"], "full")
        .select(
            "country", "_day",
            F.last("_rate", ignorenulls=True).over(until_now).alias("rate"),
            F.last(F.when(F.col("_rate").isNotNull(), F.col("_day")), ignorenulls=True).over(until_now).alias("rate_date"),
        )
    )
    return prices.join(rates, ["country", "_day"], "left").select(
        *observations.columns, "rate", "rate_date", (F.col("price") / F.col("rate")).alias("price_usd")
    )
