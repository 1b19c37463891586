"""Responses landing per feed in short time windows, counted while the fetching goes on.

The stream keeps the id of every response, so that a copy isn't counted again however late it
arrives, and the count of every window, so that no response is lost for arriving out of order.
Both lie on the executors' disks and in the checkpoint, not in memory.  Bodies aren't read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger.plans.common import is_rate_run
from price_ledger.sources import versions
from price_ledger.streaming.source import response_stream, run_batches

WINDOW_MINUTES = 10
LATE_HOURS = 24

COUNTS = "feed string, window_start timestamp, n_landed bigint, n_late bigint"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_due() -> Column:
    """When a response's run was due: rate runs at 22:22:00 UTC of their date, others at the time in their id.

    NULL for an id that states no time.
    """
    stated = F.when(is_rate_run(), F.concat(F.substring("run_id", 4, 10), F.lit("T22:22:00"))).otherwise(F.col("run_id"))
    return F.try_to_timestamp(F.concat(stated, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def count_landed(responses: DataFrame, window_minutes: int = WINDOW_MINUTES, late_hours: int = LATE_HOURS) -> DataFrame:
    """Responses per feed and window of ``fetched_at``, and those fetched over ``late_hours`` after their run was due.

    Windows begin at full multiples of their length in UTC.  A run whose id states no time has no late responses.
    """
    late = F.col("fetched_at") > run_due() + F.make_dt_interval(hours=F.lit(late_hours))
    return (
        responses.select("response_id", "feed", "fetched_at", late.alias("late"))
        .dropDuplicates(["response_id"])
        .groupBy("feed", F.window("fetched_at", f"{window_minutes} minutes"))
        .agg(F.count("*").alias("n_landed"), F.count_if("late").alias("n_late"))
        .select("feed", F.col("window.start").alias("window_start"), "n_landed", "n_late")
    )


def landing_counts(
    spark: SparkSession,
    responses_path: str,
    area: str,
    *,
    window_minutes: int = WINDOW_MINUTES,
    late_hours: int = LATE_HOURS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count everything that has landed; see :func:`count_landed`.

    Each batch writes the new counts of the windows that it changed under ``area``, where a later
    call resumes.  Keep the parameters of the first call.  Returns the counts of all windows.
    """
    root = f"{area.rstrip('/')}/landing_counts"
    own = spark.newSession()  # where this stream keeps its state concerns no other stream
    own.conf.set("spark.sql.streaming.stateStore.providerClass", _ON_DISK)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    counts = count_landed(response_stream(own, responses_path, max_files_per_trigger), window_minutes, late_hours)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        versions.write_attempt(batch, f"{root}/counts/batch={batch_id}")

    run_batches(counts, on_batch, f"{root}/checkpoint", "update")
    written = versions.read_attempts(spark, f"{root}/counts")
    if written is None:
        return spark.createDataFrame([], COUNTS)
    # Counts only grow: the greatest is the newest.
    return written.groupBy("feed", "window_start").agg(F.max("n_landed").alias("n_landed"), F.max("n_late").alias("n_late"))
