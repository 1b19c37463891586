"""Read stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from price_ledger import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` from a folder of Parquet tables, never inferring the schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "responses")


def read_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feeds")
