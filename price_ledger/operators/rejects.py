"""Rejects: every problem that set a response or its rows aside, and counts per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.operators import prices as P
from price_ledger.operators.rates import extract_rates
from price_ledger.sources.responses import is_counted, unusable_reason
from price_ledger.sources.staging import IN_PLAN, Stage

REJECT_COLUMNS = P.REJECT_COLUMNS


def scan_rejects(responses: DataFrame) -> DataFrame:
    """One reject per landed response that is not counted (bad status or no body)."""
    return (
        responses.where(~F.coalesce(is_counted(), F.lit(False)))
        .select(
            "response_id", "run_id", "feed", "city_code", "category_code",
            F.lit("scan").alias("stage"), F.lit(None).cast("int").alias("pos"),
            unusable_reason().alias("reason"), F.lit(1).alias("n"),
        )
        .dropDuplicates(["response_id"])
    )


def all_extraction_rejects(responses: DataFrame, feeds: DataFrame,
                           stage: Stage = IN_PLAN) -> DataFrame:
    """Rejects of scanning, rate extraction and price-site extraction, one per problem."""
    _, rate_rejects = extract_rates(responses, feeds, stage=stage)
    site = P.extract_site(responses, stage)
    rejects = (
        scan_rejects(responses)
        .unionByName(rate_rejects.select(*REJECT_COLUMNS))
        .unionByName(site.rejects.select(*REJECT_COLUMNS))
    )
    return P.dedupe_rejects(rejects)


def extraction_rejects(rejects: DataFrame) -> DataFrame:
    """One row per response with at least one problem: their number and one reason."""
    return rejects.groupBy("response_id").agg(
        F.any_value("run_id").alias("run_id"),
        F.any_value("feed").alias("feed"),
        F.sum("n").cast("int").alias("n_problems"),
        F.min("reason").alias("reason"),
    )


def reject_summary(responses: DataFrame, rejected_ids: DataFrame) -> DataFrame:
    """Per (run_id, feed): responses landed, usable and set aside.

    Responses are first reduced to one row per response_id (a keyed
    aggregation that absorbs copies map-side), then counted per source.
    """
    landed = responses.groupBy("response_id").agg(
        F.any_value("run_id").alias("run_id"),
        F.any_value("feed").alias("feed"),
        F.max(is_counted().cast("int")).alias("_usable"),
    )
    flagged = rejected_ids.select("response_id").distinct().withColumn("_rejected", F.lit(1))
    return (
        landed.join(flagged, "response_id", "left")
        .groupBy("run_id", "feed")
        .agg(
            F.count(F.lit(1)).alias("n_landed"),
            F.sum("_usable").cast("bigint").alias("n_usable"),
            F.sum(F.coalesce("_rejected", F.lit(0))).cast("bigint").alias("n_rejected"),
        )
    )
