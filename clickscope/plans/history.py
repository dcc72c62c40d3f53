"""What was known about a site, app, device or ad when an impression's hour began.

A click counts from the first full hour after it has both happened and landed. Impressions are therefore counted per
value and hour, totalled along the hours, and looked up by each row's own hour: no row is ever compared with another,
and a value that holds a third of the table has one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.encoding import BROADCAST_VALUES
from clickscope.operators.prepare import one_copy_per_key, split_valid
from clickscope.plans.preparation import run_name
from clickscope.plans.profiling import EVENT_TS_SQL
from clickscope.plans.segments import value_key
from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_impressions

HISTORY_COLUMNS = ("site_id", "app_id", "device_id", "device_ip", "device_model", "C14")


def hour_number(time: Column) -> Column:
    """Full hours since 1970 on the clock of ``time``, whatever the session's time zone."""
    return F.datediff(time, F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def with_history(rows: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """``id, click, event_ts`` and, per column, the impressions and clicks known before the row's ``event_ts``.

    ``event_ts`` must be a full hour and ``id`` unique. A row belongs to a value's history if its ``event_ts`` and
    ``received_at`` both lie before. Null is a value like any other; without history both counts are 0.
    """
    known = hour_number(F.greatest("event_ts", "received_at")) + 1
    keyed = rows.select("id", "click", "event_ts", hour_number(F.col("event_ts")).alias("hour"), known.alias("known"),
                        *[value_key(F.col(c)).alias(f"value_{n}") for n, c in enumerate(columns)])
    values = F.array(*[F.struct(F.lit(n).alias("place"), F.col(f"value_{n}").alias("value")) for n in range(len(columns))])
    # A row counts for its values when it is known, and asks for their totals in its own hour.
    none = F.lit(0).cast("long")
    moments = F.array(
        F.struct(F.col("known").alias("hour"), F.lit(1).cast("long").alias("impressions"), F.col("click").cast("long").alias("clicks")),
        F.struct("hour", none.alias("impressions"), none.alias("clicks")))
    long = keyed.select(moments.alias("moments"), F.inline(values)).select("place", "value", F.inline("moments"))
    so_far = Window.partitionBy("place", "value").orderBy("hour")
    path = f"{job_dir(rows.sparkSession, 'history_totals')}/totals"
    long.groupBy("place", "value", "hour").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")).select(
        "place", "value", "hour", *[F.sum(c).over(so_far).alias(c) for c in ("impressions", "clicks")]).write.parquet(path)
    totals = rows.sparkSession.read.parquet(path)
    # One row per column.
    sizes = {r["place"]: r["count"] for r in totals.groupBy("place").count().collect()}
    found = keyed.drop("known")
    for n, c in enumerate(columns):
        own = totals.where(F.col("place") == n).select(
            F.col("value").alias(f"value_{n}"), "hour", *[F.col(kind).alias(f"{c}_{kind}") for kind in ("impressions", "clicks")])
        # Rows only move for columns with very many values.
        own = F.broadcast(own) if sizes.get(n, 0) <= BROADCAST_VALUES else own
        found = found.join(own, [f"value_{n}", "hour"]).drop(f"value_{n}")
    return found.drop("hour")


def history_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training rows with the past impressions and clicks of their site, app, device and ad, stored by event day."""
    good, _ = split_valid(read_impressions(spark, table_dir))
    out = f"{job_dir(spark, 'history_features', run_name(table_dir))}/rows"
    # Stored without copies, since counting values and looking them up each read the rows.
    clean = f"{job_dir(spark, 'history_rows')}/rows"
    one_copy_per_key(good.select("id", "click", "event_ts", "received_at", *HISTORY_COLUMNS)).write.parquet(clean)
    rows = with_history(spark.read.parquet(clean))
    rows.withColumn("event_date", F.to_date("event_ts")).write.mode("overwrite").partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select(*rows.columns)


# --- Reference SQL ------------------------------------------------------------

# Every row against every earlier one with the same value.
HISTORY_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ad_impressions)
           WHERE click IN (0, 1) AND event_ts IS NOT NULL)
SELECT id, click, event_ts, {", ".join(
    f'''(SELECT count(*) FROM r h WHERE h."{c}" IS NOT DISTINCT FROM r."{c}" AND h.event_ts < r.event_ts
         AND h.received_at < r.event_ts) AS "{c}_impressions",
        (SELECT count(*) FROM r h WHERE h."{c}" IS NOT DISTINCT FROM r."{c}" AND h.event_ts < r.event_ts
         AND h.received_at < r.event_ts AND h.click = 1) AS "{c}_clicks"''' for c in HISTORY_COLUMNS)}
FROM r
"""
