"""Price history: validity intervals of each product's price over the price runs.

The price-side counterpart of the rate backfill.  Per product key (country,
city_code, category_code, name), observations are taken in run order; a
version starts at the first observation and wherever the price differs from
the previous observation's, and ``until`` is the next version's ``since``.
A run that did not list the product changes nothing.  The ordering windows
are partitioned by key and run month (see
:func:`price_ledger.operators.history.shift_in_order`), so a product observed
in very many runs is never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.operators.history import shift_in_order
from price_ledger.schemas import PRICE_KEY


def price_history(observations: DataFrame) -> DataFrame:
    """Versions of each product's price from conformed observations of all runs.

    ``observations``: rows with the staging columns and ``run_id``; at most one
    per (run_id, key).  ``since``/``until`` are run dates.
    """
    obs = observations.select(
        *PRICE_KEY, "city", "category", "price", "run_id",
        F.to_date(F.substring("run_id", 1, 10)).alias("run_date"),
    )
    month = F.substring("run_id", 1, 7)
    with_prev = shift_in_order(obs, PRICE_KEY, ["run_id"], "price", month, "prev", "_prev")
    starts = with_prev.where(~F.col("price").eqNullSafe(F.col("_prev"))).select(
        *PRICE_KEY, "city", "category", "price", "run_id", F.col("run_date").alias("since")
    )
    versions = shift_in_order(starts, PRICE_KEY, ["run_id"], "since", month, "next", "until")
    return versions.select(
        "country", "city_code", "city", "category_code", "category", "name", "price", "since", "until"
    )
