"""Streaming jobs over a landing folder of impression and request files."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.time import event_timestamp
from clickscope.operators import prepare as R
from clickscope.plans.preparation import run_name
from clickscope.schema import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA, REQUEST_SCHEMA
from clickscope.sources.storage import job_dir
from clickscope.streaming.common import BATCH, landing_stream, read_batches, run_until_done, unseen, write_batch

log = logging.getLogger(__name__)

# A row counts for its hour only if it lands within this many hours of the hour's start.
ALLOWED_LATENESS_HOURS = 7


def ingest_stream(spark: SparkSession, landing: str, out: str, table: str = "ad_impressions") -> DataFrame:
    """Validates landing impressions, quarantines bad rows and appends one row per new id.

    Returns the typed table after everything available has been processed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = R.split_valid(batch)
        fresh = unseen(R.one_copy_per_key(good), f"{out}/typed", batch_id)
        write_batch(fresh, f"{out}/typed", batch_id)
        write_batch(bad, f"{out}/quarantine", batch_id)

    run_until_done(landing_stream(spark, landing, table, IMPRESSION_SCHEMA), handle, f"{out}/checkpoint",
                   f"ingest_{run_name(out)}")
    typed = read_batches(spark, f"{out}/typed")
    if typed is None:
        return spark.createDataFrame([], IMPRESSION_SCHEMA).withColumn("event_ts", F.lit(None).cast("timestamp_ntz"))
    return typed.select(*IMPRESSION_COLUMNS, "event_ts")


def stream_ingest_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Continuous ingestion of landing impressions into the typed table, resumable after a stop."""
    return ingest_stream(spark, table_dir, job_dir(spark, "stream_ingest_impressions", run_name(table_dir)))


def hourly_ctr_stream(spark: SparkSession, landing: str, out: str, table: str = "ad_impressions") -> DataFrame:
    """Running click-through rate per event hour; rows landing over 7 hours after their hour starts are dropped.

    Each batch adds the counts of ids no earlier batch counted and records how
    many rows it dropped as late. An hour is closed, and written to
    ``closed``, once the latest landing time passes its start plus the allowed
    lateness. Returns the final counts of every hour.
    """
    lateness = F.expr(f"INTERVAL {ALLOWED_LATENESS_HOURS} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ts = event_timestamp("hour")
        # Copies are found among these few columns of fixed width, which takes no sorting.
        valid = batch.where(F.col("click").isin(0, 1)).select("id", "click", "received_at", ts.alias("hour_start")).where(
            F.col("hour_start").isNotNull())
        fresh = unseen(R.one_copy_per_key(valid), f"{out}/seen", batch_id)
        tagged = fresh.withColumn("late", F.col("received_at") > F.col("hour_start") + lateness)
        write_batch(tagged, f"{out}/seen", batch_id)
        stored = batch.sparkSession.read.schema(tagged.schema).parquet(f"{out}/seen/{BATCH}={batch_id}")
        counts = stored.groupBy("hour_start").agg(
            F.count_if(~F.col("late")).alias("impressions"),
            F.sum(F.when(~F.col("late"), F.col("click")).otherwise(0)).cast("long").alias("clicks"),
            F.count_if(F.col("late")).alias("late_rows"),
            F.max("received_at").alias("landed_until"),
        )
        write_batch(counts, f"{out}/counts", batch_id)
        totals = read_batches(spark, f"{out}/counts")
        horizon = totals.agg(F.max("landed_until")).scalar()
        closed = (
            totals.groupBy("hour_start").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                                             F.min(BATCH).alias("first_batch"))
            .where((F.col("hour_start") + lateness < horizon) & (F.col("impressions") > 0))
        )
        emitted = read_batches(spark, f"{out}/closed")
        if emitted is not None:
            closed = closed.join(emitted.where(F.col(BATCH) != batch_id).select("hour_start"), "hour_start", "left_anti")
        write_batch(closed.drop("first_batch"), f"{out}/closed", batch_id)

    run_until_done(landing_stream(spark, landing, table, IMPRESSION_SCHEMA), handle, f"{out}/checkpoint",
                   f"hourly_{run_name(out)}")
    totals = read_batches(spark, f"{out}/counts")
    if totals is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, impressions bigint, clicks bigint, ctr double")
    late = totals.agg(F.sum("late_rows")).collect()[0][0]
    log.info("rows dropped as late: %s", late)
    final = totals.groupBy("hour_start").agg(F.sum("impressions").cast("long").alias("impressions"),
                                             F.sum("clicks").cast("long").alias("clicks"))
    return final.where(F.col("impressions") > 0).withColumn("ctr", F.col("clicks") / F.col("impressions"))


def stream_hourly_ctr(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running click-through rate per event hour over the impression stream, six hours of lateness allowed."""
    return hourly_ctr_stream(spark, table_dir, job_dir(spark, "stream_hourly_ctr", run_name(table_dir)))


def score_stream(spark: SparkSession, landing: str, out: str, model: PipelineModel, model_name: str,
                 table: str = "ad_requests") -> DataFrame:
    """Scores landing requests with a model loaded once for the run, each request id exactly once."""
    from clickscope.plans.training import score_request_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{out}/predictions", batch_id)
        pred, bad = score_request_rows(fresh, model, model_name)
        write_batch(pred, f"{out}/predictions", batch_id, ["model"])
        write_batch(bad, f"{out}/quarantine", batch_id)

    run_until_done(landing_stream(spark, landing, table, REQUEST_SCHEMA), handle, f"{out}/checkpoint",
                   f"score_{run_name(out)}")
    schema = T.StructType.fromDDL("model string, id string, y_pred int, y_score double, batch bigint")
    pred = read_batches(spark, f"{out}/predictions", schema)
    if pred is None:
        return spark.createDataFrame([], "model string, id string, y_pred int, y_score double")
    return pred.select("model", "id", "y_pred", "y_score")


def stream_score_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores ad requests as they land with the saved whole-table model, each request exactly once."""
    from clickscope.plans.training import saved_model

    name, model = saved_model(spark, table_dir)
    return score_stream(spark, table_dir, job_dir(spark, "stream_score_requests", run_name(table_dir)), model, name)


# --- Reference SQL ------------------------------------------------------------

_EVENT_TS = ("CASE WHEN regexp_full_match(hour, '[0-9]{1,8}') "
             "THEN try_strptime('20' || lpad(hour, 8, '0'), '%Y%m%d%H') END")

STREAM_INGEST_IMPRESSIONS_SQL = f"""
SELECT DISTINCT * FROM (SELECT *, {_EVENT_TS} AS event_ts FROM ad_impressions)
WHERE click IN (0, 1) AND event_ts IS NOT NULL
"""

STREAM_HOURLY_CTR_SQL = f"""
SELECT hour_start, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr
FROM (SELECT DISTINCT id, click, received_at, {_EVENT_TS} AS hour_start FROM ad_impressions WHERE click IN (0, 1))
WHERE hour_start IS NOT NULL AND received_at <= hour_start + INTERVAL {ALLOWED_LATENESS_HOURS} HOUR
GROUP BY hour_start
"""
