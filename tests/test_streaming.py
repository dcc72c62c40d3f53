"""Streaming jobs: results equal one batch run, whatever the batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clickscope.sources.tables import read_impressions
from clickscope.streaming import jobs as J
from clickscope.streaming import upsert as U
from tests.oracle import assert_same


def _land(df, folder, days):
    """Writes the rows landed on the given days as new files of the landing folder."""
    part = df.where(F.to_date("received_at").isin(days))
    part.coalesce(1).write.mode("append").parquet(f"{folder}/ad_impressions.parquet")


@pytest.fixture()
def landing(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    df = read_impressions(spark, sf0001)
    days = sorted(r[0] for r in df.select(F.to_date("received_at")).distinct().collect())
    return folder, df, days


@pytest.mark.parametrize("job,sql", [(J.ingest_stream, J.STREAM_INGEST_IMPRESSIONS_SQL),
                                     (J.hourly_ctr_stream, J.STREAM_HOURLY_CTR_SQL)],
                         ids=["ingest", "hourly_ctr"])
def test_restarted_stream_equals_batch(spark, sf0001, landing, job, sql):
    folder, df, days = landing
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = len(days) // 2
    for d in days[:half]:
        _land(df, folder, [d])
    job(spark, folder, out)           # first run stops after what has landed
    for d in days[half:]:
        _land(df, folder, [d])
    result = job(spark, folder, out)  # restart resumes from the checkpoint
    assert_same(result, sql, sf0001)
    again = job(spark, folder, out)   # a rerun with nothing new changes nothing
    assert again.count() == result.count()


def test_day_upserts_equal_one_aggregate_and_reruns_change_nothing(spark, sf0001):
    df = read_impressions(spark, sf0001)
    store = tempfile.mkdtemp(prefix="stats-")
    days = U.landing_days(df)
    for d in reversed(days):
        U.merge_day(df, d, store)
    U.merge_day(df, days[0], store)
    assert_same(U.merged(spark, store).select("column_name", "value", "impressions", "clicks", "ctr"),
                U.UPSERT_CATEGORY_STATS_SQL, sf0001)
    assert isinstance(days[0], dt.date)


def test_files_that_wait_are_taken_in_one_batch(spark, landing):
    folder, df, days = landing
    out = tempfile.mkdtemp(prefix="stream-out-")
    for d in days[:4]:
        _land(df, folder, [d])
    J.ingest_stream(spark, folder, out)
    assert [r["batch"] for r in spark.read.parquet(f"{out}/typed").select("batch").distinct().collect()] == [0]


def test_hourly_rates_look_for_copies_in_few_columns(spark, sf0001, tmp_path, monkeypatch):
    compared, unique = [], J.R.one_copy_per_key
    monkeypatch.setattr(J.R, "one_copy_per_key", lambda df, *args: compared.append(df.columns) or unique(df, *args))
    J.hourly_ctr_stream(spark, sf0001, str(tmp_path / "hourly"))
    assert compared and all(set(c) == {"id", "click", "received_at", "hour_start"} for c in compared)
