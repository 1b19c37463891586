"""What changed between two versions of a published table, and following such changes.

Tables hold repeated rows and no key that is unique, so versions are compared as multisets: how
often each distinct row occurs.  All columns count, text exactly and NULL equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from price_ledger.sources import versions


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that occur more often in one table than in the other.

    ``change`` is 'added' for those of ``new`` and 'removed' for those of ``old``; ``n`` says how
    many more.  Both tables are read once and summed up before they are shuffled.
    """
    columns = [F.col(f"`{c}`") for c in old.columns]
    both = old.select(*columns, F.lit(-1).alias("_n")).unionByName(new.select(*columns, F.lit(1).alias("_n")))
    more = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return more.select(
        F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("n"), *columns
    )


def version_changes(spark: SparkSession, root: str, schema: StructType,
                    old: int | None = None, new: int | None = None) -> DataFrame:
    """What ``row_changes`` finds between two versions of the table at ``root``.

    By default the newest version is compared with the one before it.  A single version counts as
    added as a whole.
    """
    complete = versions.complete_versions(spark, root)
    new = complete[-1] if new is None and complete else new
    if old is None:
        old = max((v for v in complete if v < new), default=None) if new is not None else None
    if new is None:
        raise FileNotFoundError(f"no complete version under {root}")
    before = spark.createDataFrame([], schema) if old is None else versions.read_version(spark, root, old, schema)
    return row_changes(before, versions.read_version(spark, root, new, schema))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with each added row n times more and each removed row n times less.

    Fails if a row is to be removed more often than the table holds it: then it isn't a copy of
    the version that the changes start from.
    """
    columns = [F.col(f"`{c}`") for c in table.columns]
    signed = F.when(F.col("change") == "added", F.col("n")).otherwise(-F.col("n"))
    counts = (
        table.select(*columns, F.lit(1).cast("long").alias("_n"))
        .unionByName(changes.select(*columns, signed.alias("_n")))
        .groupBy(*columns).agg(F.sum("_n").alias("_n"))
    )
    checked = F.when(F.col("_n") >= 0, F.col("_n")).otherwise(
        F.raise_error(F.lit("the changes remove rows that the table lacks")).cast("long")
    )
    times = F.array_repeat(F.lit(0), checked.cast("int"))
    return counts.select(*columns, F.explode(times).alias("_copy")).drop("_copy")
