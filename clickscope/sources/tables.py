"""Parquet tables in a table folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.schema import IMPRESSION_SCHEMA, REQUEST_SCHEMA


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """A table as stored, with the schema its Parquet footer declares."""
    return spark.read.parquet(table_path(table_dir, name))


def read_impressions(spark: SparkSession, table_dir: str, name: str = "ad_impressions") -> DataFrame:
    """Labelled impressions under the explicit schema, columns matched by name."""
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(table_path(table_dir, name))


def read_requests(spark: SparkSession, table_dir: str, name: str = "ad_requests") -> DataFrame:
    """Unlabelled requests under the explicit schema, columns matched by name."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(table_dir, name))
