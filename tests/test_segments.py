"""Error segments, feature crosses and history features against SQL and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickscope.plans import history, segments
from tests.oracle import assert_same

CASES = [
    (segments.error_segments, segments.ERROR_SEGMENTS_SQL),
    (segments.feature_crosses, segments.FEATURE_CROSSES_SQL),
    (history.history_features, history.HISTORY_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    table_dir = f"{data_root}/{folder}"
    # Values are compared after rounding to nine digits, where sums in another order may differ by one step.
    assert_same(job(spark, table_dir), sql, table_dir, tol=2e-9)


def test_a_cross_finds_what_neither_column_shows(spark):
    """Clicks follow whether two columns agree, so each alone ranks at random; ``c`` repeats ``a``."""
    n = F.col("id")
    rows = spark.range(4000).select(
        (n % 2).alias("a"), F.floor(n / 2 % 2).alias("b"), (n % 2 + 5).alias("c"),
        (n % 2 == F.floor(n / 2 % 2)).cast("int").alias("click"), (F.floor(n / 4) % 4 == 0).alias("test"))
    got = {r[:2]: r[2:] for r in segments.crossed_aucs(rows, ("a", "b", "c"), F.col("test")).collect()}
    assert got == {("a", "b"): (0.5, 0.5, 1.0), ("a", "c"): (0.5, 0.5, 0.5), ("b", "c"): (0.5, 0.5, 1.0)}
    empty = segments.crossed_aucs(rows.limit(0), ("a", "b", "c"), F.col("test")).collect()
    assert [tuple(r[2:]) for r in empty] == [(None, None, None)] * 3


def test_history_counts_what_had_landed(spark):
    at = lambda hour, minute=0: dt.datetime(2014, 10, 21, hour, minute)
    rows = [("1", 1, at(0), at(0, 30), "x"), ("2", 1, at(0), at(2, 0), "x"), ("3", 0, at(1), at(1, 5), "x"),
            ("4", 0, at(2), at(2, 5), "x"), ("5", 1, at(3), at(3, 1), "x"), ("6", 0, at(3), at(3, 1), None)]
    table = spark.createDataFrame(rows, "id string, click int, event_ts timestamp_ntz, received_at timestamp_ntz, s string")
    got = {r["id"]: (r["s_impressions"], r["s_clicks"]) for r in history.with_history(table, ["s"]).collect()}
    assert got == {"1": (0, 0), "2": (0, 0), "3": (1, 1), "4": (2, 1), "5": (4, 2), "6": (0, 0)}
