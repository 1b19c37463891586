"""Stage boundaries: write an intermediate table once and read it back.

Several results of one job (rows and their rejects, completion and the
snapshot) derive from the same parse.  Writing the parse output to the shared
area and reading it back parses each body exactly once, cuts the lineage (a
lost executor recomputes from the staged table, not from the bodies) and
keeps later plans small.  :data:`IN_PLAN` is the no-op used when a result has
a single consumer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Stage = Callable[[DataFrame, str], DataFrame]


def IN_PLAN(df: DataFrame, name: str) -> DataFrame:
    return df


class Staging:
    """Stage tables under a fresh folder ``root``/<attempt>/<name>.

    Each instance writes into its own new folder, so no earlier execution's
    files are ever replaced or removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
