"""Days for which the rate history gives one series two rates.

Two intervals overlap if the one that begins later begins within the other.  So each interval is
dealt to the periods that it covers and looked for in the period of the other's first day: an
equi-join, which spreads a long series over its periods.  Equal rows are joined once and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.operators.history import is_live
from price_ledger.schemas import SERIES

#: Days of one period.
PERIOD = 64


def interval_conflicts(history: DataFrame) -> DataFrame:
    """Each pair of live rows of one series that hold on a common day, whatever their values.

    The first of a pair is the one of the earlier ``since``, then the earlier ``until`` (NULL
    last), then the smaller value (NULL first); the other's columns begin with ``other_``.  Rows
    that hold on no day, or lack a part of their series, conflict with nothing.
    """
    holds = F.col("since").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("since")))
    rows = (
        history.where(is_live() & holds).dropna(subset=list(SERIES))
        .groupBy(*SERIES, "value", "since", "until").agg(F.count("*").cast("int").alias("copies"))
        .withColumn("place", F.struct("since", F.col("until").isNull(), "until", "value"))
    )
    # No row begins after the last one, so nothing is looked for beyond it.
    starts = F.max("since").alias("last_since")
    period = F.floor(F.unix_date("since") / PERIOD)
    ends = F.least(F.date_sub("until", 1), F.col("last_since"))
    covering = rows.join(rows.groupBy(*SERIES).agg(starts), list(SERIES)).withColumn(
        "period", F.explode(F.sequence(period, F.floor(F.unix_date(ends) / PERIOD)))
    )
    a, b = covering.alias("a"), rows.withColumn("period", period).alias("b")
    same = F.col("a.period") == F.col("b.period")
    for c in SERIES:
        same = same & (F.col(f"a.{c}") == F.col(f"b.{c}"))
    within = F.col("a.until").isNull() | (F.col("b.since") < F.col("a.until"))
    columns = [
        *[F.col(f"a.{c}") for c in (*SERIES, "value", "since", "until")],
        *[F.col(f"b.{c}").alias(f"other_{c}") for c in ("value", "since", "until")],
    ]
    different = a.join(b, same & within & (F.col("a.place") < F.col("b.place"))).select(
        *columns, (F.col("a.copies").cast("long") * F.col("b.copies")).alias("pairs")
    )
    equal = rows.where("copies > 1").select(
        *SERIES, "value", "since", "until",
        *[F.col(c).alias(f"other_{c}") for c in ("value", "since", "until")],
        F.expr("copies * (copies - 1L) div 2").alias("pairs"),
    )
    found = different.unionByName(equal)
    return found.withColumn("pairs", F.explode(F.sequence(F.lit(1).cast("long"), "pairs"))).drop("pairs")
