"""Watching retail prices: outliers, the largest changes and summaries.

All read the conformed observations of every price run.  A product is (category_code, name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_ledger.operators.price_levels import PRODUCT

DAYS = 90
#: Prices beyond these shares of the usual one are outliers.
LOW, HIGH = 0.8, 1.25
MOVERS = 10


def price_outliers(observations: DataFrame, days: int = DAYS, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Prices below ``low`` or above ``high`` times the median of the ``days`` before.

    The median is that of the same product in the same city.  Days are counted by the calendar,
    and the day itself is left out.  A product without earlier prices has no outliers.
    """
    day = F.unix_date(F.to_date(F.substring("run_id", 1, 10)))
    before = Window.partitionBy("city_code", *PRODUCT).orderBy("_day").rangeBetween(-days, -1)
    # percentile, unlike median, may be taken over a frame; it is exact too.
    compared = observations.where("price > 0").withColumn("_day", day).select(
        "run_id", "city_code", *PRODUCT, "price", F.count("*").over(before).alias("n_before"),
        F.percentile("price", 0.5).over(before).alias("median_price"),
    )
    ratio = F.col("price") / F.col("median_price")
    return compared.where("n_before > 0").withColumn("ratio", ratio).where((ratio < low) | (ratio > high))


def top_movers(observations: DataFrame, k: int = MOVERS) -> DataFrame:
    """The ``k`` products of each run and city whose price changed most since the city's last run.

    Changes are relative to the old price, and up counts as much as down.  Equal changes go by
    name, then category.  Spark keeps ``k`` rows per city and task before it sorts them together.
    """
    prices = observations.where("price > 0").select("run_id", "city_code", *PRODUCT, "price")
    by_run = Window.partitionBy("city_code").orderBy("run_id")
    runs = prices.select("city_code", "run_id").distinct().withColumn("_run", F.row_number().over(by_run))
    product = Window.partitionBy("city_code", *PRODUCT).orderBy("_run")
    old_price = F.when(F.lag("_run").over(product) == F.col("_run") - 1, F.lag("price").over(product))
    change = F.round((F.col("price") - F.col("old_price")) / F.col("old_price"), 6)
    changed = (
        prices.join(runs, ["city_code", "run_id"]).withColumn("old_price", old_price)
        .withColumn("change", change).where("change <> 0")
    )
    from_largest = Window.partitionBy("run_id", "city_code").orderBy(F.desc(F.abs("change")), "name", "category_code")
    return changed.withColumn("place", F.row_number().over(from_largest)).where(F.col("place") <= k).select(
        "run_id", "city_code", "place", *PRODUCT, "old_price", "price", "change"
    )


def price_summary(observations: DataFrame) -> DataFrame:
    """Number, mean and median of each run's prices by city and category, by each, and overall.

    ``level`` tells a total from a code that is missing: codes that it doesn't divide by are NULL.
    """
    sets = [["run_id", "city_code", "category_code"], ["run_id", "city_code"], ["run_id", "category_code"], ["run_id"]]
    level = (
        F.when(F.grouping("city_code") + F.grouping("category_code") == 0, "city_category")
        .when(F.grouping("city_code") == 0, "city").when(F.grouping("category_code") == 0, "category")
        .otherwise("run")
    )
    return observations.groupingSets(
        [[F.col(c) for c in columns] for columns in sets], "run_id", "city_code", "category_code"
    ).agg(
        level.alias("level"), F.count("*").alias("n_prices"), F.avg("price").alias("mean_price"),
        F.median("price").alias("median_price"),
    ).select("run_id", "level", "city_code", "category_code", "n_prices", "mean_price", "median_price")
