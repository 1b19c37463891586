"""An archive of landed responses, divided by feed and fetch date.

Folders are named ``for_feed=.../fetch_date=...``; the feed also stays a column of the
files, since a folder name cannot tell an empty text from a missing one.  Each response lies in
one file, and a file appears whole or not at all.  So after a stop the next execution
adds just the responses that are not there yet.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.sources.versions import list_dir

_STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.RESPONSES)}, for_feed string, fetch_date date"


def read_archive(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """The archived responses with their fetch date; those of one feed read only its folders."""
    if not any(name.startswith("for_feed=") for name in list_dir(spark, folder)):
        return spark.createDataFrame([], _STORED).drop("for_feed")
    rows = spark.read.schema(_STORED).parquet(folder)
    return (rows if feed is None else rows.where(F.col("for_feed") == feed)).drop("for_feed")


def archive_responses(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Add every response that ``folder`` lacks, once, and return the whole archive.

    Failed responses and those without a body are archived too.  Bodies are dealt by feed and
    date before the write, so that a folder gets few files; large folders are split.
    """
    archived = read_archive(spark, folder).select("response_id")
    new = responses.join(archived, "response_id", "left_anti").dropDuplicates(["response_id"])
    dealt = new.select(
        *[f.name for f in schemas.RESPONSES], F.col("feed").alias("for_feed"), F.to_date("fetched_at").alias("fetch_date")
    ).hint("rebalance", "for_feed", "fetch_date")
    dealt.write.mode("append").partitionBy("for_feed", "fetch_date").parquet(folder)
    return read_archive(spark, folder)
