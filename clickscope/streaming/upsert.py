"""Per-value click statistics of the target-encoded codes, maintained one landing day at a time.

Each landing day's counts are stored as that day's contribution, keyed by
(column, value); rerunning a day replaces its contribution instead of adding
it again. The merged table, one row per key, is stored as well. It is the sum
of the contributions, so it always equals one aggregate over every day so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.encoding import as_text
from clickscope.operators.prepare import one_copy_per_key
from clickscope.plans.preparation import run_name
from clickscope.schema import TARGET_ENCODED
from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_impressions


def day_counts(impressions: DataFrame, day: dt.date, columns=TARGET_ENCODED) -> DataFrame:
    """``(column_name, value, impressions, clicks)`` of one landing day's counted rows."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    rows = impressions.where(
        (F.col("received_at") >= F.expr(f"TIMESTAMP_NTZ '{start.isoformat(sep=' ')}'"))
        & (F.col("received_at") < F.expr(f"TIMESTAMP_NTZ '{end.isoformat(sep=' ')}'"))
        & F.col("click").isin(0, 1)
    )
    text = one_copy_per_key(rows).select("click", *[as_text(c).alias(c) for c in columns])
    long = text.unpivot(["click"], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("long").alias("clicks"))


def merge_day(impressions: DataFrame, day: dt.date, store: str) -> None:
    """Stores one day's contribution, replacing an earlier run of the same day."""
    day_counts(impressions, day).write.mode("overwrite").parquet(f"{store}/contributions/day={day.isoformat()}")


def merged(spark: SparkSession, store: str) -> DataFrame:
    """The merged statistics: all stored day contributions summed by key."""
    parts = spark.read.parquet(f"{store}/contributions")
    return parts.groupBy("column_name", "value").agg(
        F.sum("impressions").cast("long").alias("impressions"), F.sum("clicks").cast("long").alias("clicks")
    ).withColumn("ctr", F.col("clicks") / F.col("impressions"))


def landing_days(impressions: DataFrame) -> list[dt.date]:
    """Distinct landing dates (one per day of data: a short list)."""
    return sorted(r[0] for r in impressions.select(F.to_date("received_at")).distinct().collect() if r[0] is not None)


def upsert_category_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merges every landing day's click statistics of the wide codes into the stored table."""
    impressions = read_impressions(spark, table_dir)
    store = job_dir(spark, "upsert_category_stats", run_name(table_dir))
    for day in landing_days(impressions):
        merge_day(impressions, day, store)
    table = merged(spark, store).select("column_name", "value", "impressions", "clicks", "ctr")
    table.write.mode("overwrite").parquet(f"{store}/merged")
    return spark.read.schema(table.schema).parquet(f"{store}/merged")


UPSERT_CATEGORY_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST("{c}" AS VARCHAR) AS value, count(*) AS impressions,
       CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr
FROM (SELECT DISTINCT * FROM ad_impressions WHERE click IN (0, 1) AND received_at IS NOT NULL) GROUP BY 2"""
    for c in TARGET_ENCODED
)
