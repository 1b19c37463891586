"""Comparing retail prices: between cities, between runs and between pack sizes.

All three read the conformed observations of every price run.  A product is
(category_code, name).  Means are geometric, so a product that doubles weighs as
much as one that halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["category_code", "name"]

_SPACE = r"[\s\p{Z}\x85]*"
PACK_SIZE = (
    rf"(?i)(?<![\p{{L}}\p{{Nd}}.,])(?:([0-9]+){_SPACE}x{_SPACE})?([0-9]+(?:\.[0-9]+)?){_SPACE}"
    r"(kg|g|lt|l|ml|piezas|pieza|pzas|pza)(?![\p{L}\p{Nd}])"
)


def _positive(observations: DataFrame) -> DataFrame:
    return observations.where(F.col("price") > 0).withColumn("_log", F.log("price"))


def city_price_levels(observations: DataFrame) -> DataFrame:
    """How dear each city of a run is for the products that it shares with other cities.

    100 is the common level.  A city without shared products has a NULL level.
    """
    prices = _positive(observations)
    common = (
        prices.groupBy("run_id", *PRODUCT)
        .agg(F.avg("_log").alias("_common"), F.count("*").alias("_cities"))
        .where("_cities >= 2")
    )
    return (
        prices.join(common, ["run_id", *PRODUCT], "left")
        .groupBy("run_id", "city_code")
        .agg(
            F.max("city").alias("city"), F.count("_common").alias("n_shared"),
            (100 * F.exp(F.avg(F.col("_log") - F.col("_common")))).alias("price_level"),
        )
    )


def price_index(observations: DataFrame) -> DataFrame:
    """Chained index of each city's prices over its runs, 100 in the first.

    Each link is the mean price ratio of the products found in a run and in the city's run
    before it.  Where no product is found in both, the index stays as it was.
    """
    prices = _positive(observations).select("city_code", "run_id", *PRODUCT, "_log")
    city = Window.partitionBy("city_code").orderBy("run_id")
    runs = prices.select("city_code", "run_id").distinct().withColumn("_run", F.row_number().over(city))
    product = Window.partitionBy("city_code", *PRODUCT).orderBy("_run")
    in_both = F.lag("_run").over(product) == F.col("_run") - 1
    ratios = prices.join(runs, ["city_code", "run_id"]).select(
        "city_code", "run_id", F.when(in_both, F.col("_log") - F.lag("_log").over(product)).alias("_ratio")
    )
    links = ratios.groupBy("city_code", "run_id").agg(
        F.count("_ratio").alias("n_matched"), F.avg("_ratio").alias("_link")
    )
    return links.select(
        "city_code", "run_id", "n_matched", F.exp("_link").alias("link"),
        (100 * F.exp(F.coalesce(F.sum("_link").over(city), F.lit(0.0)))).alias("price_index"),
    )


def _pack(part: int) -> Column:
    return F.nullif(F.regexp_extract("name", PACK_SIZE, part), F.lit(""))


def unit_prices(observations: DataFrame) -> DataFrame:
    """Price per kilogram, litre or piece, from the first pack size in the product's name.

    Names without a pack size, or with one of 0, have NULL units, amounts and unit prices.
    """
    unit = F.lower(_pack(3))
    total = _pack(2).cast("double") * F.coalesce(_pack(1).cast("double"), F.lit(1.0))
    amount = F.when(unit.isin("g", "ml"), total / 1000).otherwise(total)
    base_unit = F.when(unit.isin("kg", "g"), "kg").when(unit.startswith("p"), "pza").otherwise("l")
    sized = observations.withColumn("_amount", F.when(amount > 0, amount)).withColumn("_unit", base_unit)
    return sized.select(
        "run_id", "city_code", *PRODUCT, "price",
        F.when(F.col("_amount").isNotNull(), F.col("_unit")).alias("base_unit"),
        F.col("_amount").alias("amount"), (F.col("price") / F.col("_amount")).alias("unit_price"),
    )
