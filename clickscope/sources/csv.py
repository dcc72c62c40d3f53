"""Gzip CSV landing files with a header, read under an explicit schema matched by column name.

Spark's CSV reader maps columns by position. Landing systems do not promise a
column order, so the header line is read first and the explicit schema is
laid over it by name. Text round-trips byte for byte: whitespace is kept,
quotes are doubled, null is written as ``\\N`` so that it stays distinct from
the empty string, and timestamps keep their microseconds. Text that begins
with a backslash gets a second one, so no text looks like a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.schema import IMPRESSION_SCHEMA

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Writes ``df`` as header CSV files, overwriting ``path``."""
    text = {f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
            for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(text).write.mode("overwrite").options(**_OPTIONS).option("compression", compression).csv(path)


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names in file order, from the header line only."""
    return spark.read.options(**_OPTIONS).option("inferSchema", "false").csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Reads header CSV files, typing each column by its name in ``schema``.

    Columns missing from ``schema`` are read as text; the result has the
    schema's column order, with columns absent from the files left out. Files
    whose headers differ can't be read together and raise an error. A gzip file
    is read by one task; with ``partitions`` its rows are then spread, so that
    what follows runs on as many tasks.
    """
    by_name = {f.name: f for f in schema.fields}
    in_file = header_columns(spark, path)
    file_schema = T.StructType([by_name.get(c, T.StructField(c, T.StringType(), True)) for c in in_file])
    df = spark.read.options(**_OPTIONS).schema(file_schema).option("enforceSchema", "false").csv(path)
    if partitions:
        df = df.repartition(partitions)
    ordered = [f.name for f in schema.fields if f.name in in_file]
    text = {f.name: F.when(F.col(f.name).startswith("\\\\"), F.substring(f.name, 2, 2**31 - 1)).otherwise(F.col(f.name))
            for f in file_schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(text).select(*ordered, *[c for c in in_file if c not in by_name])


def read_impressions_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, IMPRESSION_SCHEMA)
