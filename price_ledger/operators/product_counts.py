"""How many products a city offered over any span of runs, from small stored summaries.

A summary is a sketch of one run's products in one city, of bounded size.  Sketches of several
runs join into that of their union, so a product found in many runs counts once.  A run that is
stored twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger.sources import versions

#: Binary logarithm of a sketch's size.  The standard error is about 0.8 %.
PRECISION = 14
_SUMMARY = "run_id string, city_code string, products binary"


def product_summaries(observations: DataFrame) -> DataFrame:
    """run_id, city_code and products: the sketch of the city's products in the run."""
    # The length keeps apart what the joined texts alone would not.
    product = F.concat(F.length("category_code").cast("string"), F.lit(":"), "category_code", "name")
    return observations.groupBy("run_id", "city_code").agg(F.hll_sketch_agg(product, PRECISION).alias("products"))


def store_summaries(observations: DataFrame, root: str) -> str:
    """Add the summaries of the runs in ``observations`` to those under ``root``.

    Summaries stored earlier are neither read nor changed.
    """
    return versions.write_attempt(product_summaries(observations), f"{root.rstrip('/')}/{versions.attempt_id()}")


def products_offered(spark: SparkSession, root: str, first_run: str | None = None,
                     last_run: str | None = None) -> DataFrame:
    """Per city, the runs from ``first_run`` to ``last_run`` (default: all) and their different products."""
    stored = versions.read_attempts(spark, root)
    stored = spark.createDataFrame([], _SUMMARY) if stored is None else stored
    if first_run is not None:
        stored = stored.where(F.col("run_id") >= first_run)
    if last_run is not None:
        stored = stored.where(F.col("run_id") <= last_run)
    return stored.groupBy("city_code").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("n_products"),
    )
