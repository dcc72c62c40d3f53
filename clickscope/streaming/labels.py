"""Label ad requests with the clicks that land around them, as both streams come in.

Rows of each stream land in the order of ``received_at``, give or take ``DISORDER_HOURS``. So once a stream has passed a row's
time by the matching window, it can't bring a partner for that row any more. Until then the row waits in a state table,
which every batch reads and writes anew under its own number; a batch that is repeated after a stop finds the state its
first attempt found. The state holds a few days of rows however long the streams run. Where many files wait, batches are
large, so it is written seldom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.plans.preparation import run_name
from clickscope.schema import IMPRESSION_COLUMNS, REQUEST_SCHEMA
from clickscope.sources.storage import job_dir, path_kind
from clickscope.streaming.common import landing_stream, read_batches, run_until_done, write_batch

CLICK_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("clicked_at", T.TimestampNTZType()),
                             T.StructField("received_at", T.TimestampNTZType())])
WINDOW_HOURS = 72
DISORDER_HOURS = 24
STATE = T.StructType([*REQUEST_SCHEMA.fields, T.StructField("click", T.ByteType()), T.StructField("written", T.BooleanType())])
CLICK_STATE = T.StructType([*CLICK_SCHEMA.fields, T.StructField("matched", T.BooleanType())])
HORIZON = T.StructType([T.StructField("side", T.StringType()), T.StructField("until", T.TimestampNTZType())])


def _hours(n: int) -> Column:
    return F.expr(f"INTERVAL {n} HOURS")


def match(requests: DataFrame, clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Marks each request that has a click within the window, and each click that has a request.

    Marks that are already set stay. Both tables have one row per request, or per id and time of a click.
    """
    window = _hours(WINDOW_HOURS)
    near = F.col("c.received_at").between(F.col("r.received_at") - window, F.col("r.received_at") + window)
    pairs = requests.alias("r").join(clicks.alias("c"), (F.col("r.id") == F.col("c.id")) & near)
    clicked = pairs.select("r.id", F.lit(True).alias("now")).distinct()
    found = pairs.select("c.id", "c.clicked_at", F.lit(True).alias("now")).distinct()
    return (
        requests.join(clicked, "id", "left").withColumn(
            "click", F.when(F.col("now"), F.lit(1)).otherwise(F.col("click")).cast("tinyint")).select(*STATE.names),
        clicks.join(found, ["id", "clicked_at"], "left").withColumn(
            "matched", F.col("matched") | F.coalesce("now", F.lit(False))).select(*CLICK_STATE.names),
    )


def label_stream(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(labelled requests, clicks without a request)`` after everything available has been processed.

    A request is written once, as soon as it is clicked or can't be any more. Those that still wait at the end are
    returned with the label they have so far, and stay in the state for the next run.
    """
    def place(name: str, batch_id: int) -> str:
        # A batch needs the state before it, also when it is repeated; older ones are overwritten.
        return f"{out}/{name}/{batch_id % 3}"

    def state(name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        path = place(name, batch_id)
        if batch_id < 0 or path_kind(spark, path) is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def keep(df: DataFrame, name: str, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(place(name, batch_id))
        return state(name, batch_id, df.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.where("side = 'request'").select("request.*").withColumns(
            {"click": F.lit(0).cast("tinyint"), "written": F.lit(False)})
        notices = batch.where("side = 'click'").select("notice.*").withColumn("matched", F.lit(False))
        # Copies of a request are equal but for the marks; the copy that is written already counts.
        requests = state("requests", batch_id - 1, STATE).unionByName(new).groupBy("id").agg(
            F.max_by(F.struct(*STATE.names[1:]), F.struct(F.col("written").cast("int"), "click")).alias("row")).select("id", "row.*")
        # A notice that lands again later is the same click; its first landing counts for both.
        clicks = state("clicks", batch_id - 1, CLICK_STATE).unionByName(notices).groupBy(*CLICK_SCHEMA.names).agg(
            F.max("matched").alias("matched"))
        requests, clicks = match(requests, clicks)
        horizon = state("horizon", batch_id - 1, HORIZON).unionByName(batch.select(
            "side", F.coalesce("request.received_at", "notice.received_at").alias("until"))).groupBy("side").agg(
            F.max("until").alias("until"))
        passed = {r["side"]: r["until"] for r in keep(horizon.coalesce(1), "horizon", batch_id).collect()}

        def over(other_side: str) -> Column:
            """Whether the other stream can't bring a partner any more."""
            if other_side not in passed:
                return F.lit(False)
            return F.col("received_at") + _hours(WINDOW_HOURS + DISORDER_HOURS) < F.lit(passed[other_side])

        final = (F.col("click") == 1) | over("click")
        judged = keep(requests.withColumn("final", final), "judged_requests", batch_id)
        write_batch(judged.where("final and not written").select(*IMPRESSION_COLUMNS), f"{out}/labelled", batch_id)
        # A written request stays as long as copies of it or further clicks may come.
        waiting = judged.where(~(over("click") & over("request"))).withColumn("written", F.col("written") | F.col("final"))
        keep(waiting.select(*STATE.names), "requests", batch_id)
        judged = keep(clicks.withColumn("over", over("request")), "judged_clicks", batch_id)
        write_batch(judged.where("over and not matched").select("id", "clicked_at").distinct(), f"{out}/unmatched", batch_id)
        keep(judged.where("not over").select(*CLICK_STATE.names), "clicks", batch_id)
        write_batch(spark.range(1).select(F.lit(batch_id).alias("done")), f"{out}/done", batch_id)
        batch.unpersist()

    request = landing_stream(spark, landing, "ad_requests", REQUEST_SCHEMA, files_per_batch)
    notice = landing_stream(spark, landing, "request_clicks", CLICK_SCHEMA, files_per_batch)
    both = request.select(F.lit("request").alias("side"), F.struct(*REQUEST_SCHEMA.names).alias("request"),
                          F.lit(None).cast(CLICK_SCHEMA).alias("notice")).unionByName(
        notice.select(F.lit("click").alias("side"), F.lit(None).cast(REQUEST_SCHEMA).alias("request"),
                      F.struct(*CLICK_SCHEMA.names).alias("notice")))
    run_until_done(both, handle, f"{out}/checkpoint", f"label_{run_name(out)}")
    done = read_batches(spark, f"{out}/done")
    last = -1 if done is None else done.agg(F.max("batch")).first()[0]
    waiting = state("requests", last, STATE).where("not written").select(*IMPRESSION_COLUMNS)
    alone = state("clicks", last, CLICK_STATE).where("not matched").select("id", "clicked_at").distinct()
    if last < 0:
        return waiting, alone
    labelled = spark.read.schema(waiting.schema).parquet(f"{out}/labelled").select(*IMPRESSION_COLUMNS)
    unmatched = spark.read.schema(alone.schema).parquet(f"{out}/unmatched").select("id", "clicked_at")
    return labelled.unionByName(waiting), unmatched.unionByName(alone).distinct()


def stream_label_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next-day requests with the clicks that landed within 72 hours, in the layout of the training table."""
    return label_stream(spark, table_dir, job_dir(spark, "stream_label_requests", run_name(table_dir)))[0]
