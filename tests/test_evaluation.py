"""Evaluation jobs against their SQL statements, and AUC edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickscope.operators import evaluation as E
from clickscope.plans import evaluation as V
from tests.oracle import assert_same, duck_rows

CASES = [
    (V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    (V.binary_metrics, V.BINARY_METRICS_SQL),
    (V.roc_auc, V.ROC_AUC_SQL),
    (V.roc_curve, V.ROC_CURVE_SQL),
    (V.error_rate, V.ERROR_RATE_SQL),
    (V.worst_errors, V.WORST_ERRORS_SQL),
    (V.leaderboard, V.LEADERBOARD_SQL),
    (V.signed_drivers, V.SIGNED_DRIVERS_SQL),
    (V.explanation_table, V.EXPLANATION_TABLE_SQL),
    (V.evaluate_runs, V.EVALUATE_RUNS_SQL),
    (V.tune_threshold, V.TUNE_THRESHOLD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), sql, table_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_auc_is_close_to_exact(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    approx = {r["run_id"]: r for r in V.approx_roc_auc(spark, table_dir).collect()}
    _, exact = duck_rows(V.ROC_AUC_SQL, table_dir)
    exact = {r[0]: r for r in exact if r[3] is not None}
    assert set(approx) == set(exact)
    for run, r in approx.items():
        assert r["positives"] == exact[run][1] and r["negatives"] == exact[run][2]
        assert abs(r["roc_auc"] - exact[run][3]) <= 0.005


def _pred(spark, rows):
    return spark.createDataFrame(rows, "g int, id string, y_true int, y_pred int, y_score double")


def test_auc_with_tie(spark):
    df = _pred(spark, [(1, "a", 0, 0, 0.1), (1, "b", 0, 0, 0.4), (1, "c", 1, 0, 0.4), (1, "d", 1, 1, 0.8)])
    r = E.roc_auc(df, ["g"]).collect()[0]
    assert r["roc_auc"] == pytest.approx(0.875)


def test_auc_constant_score_and_one_class(spark):
    df = _pred(spark, [(1, "a", 0, 0, 0.17), (1, "b", 1, 0, 0.17), (2, "c", 1, 0, 0.3), (2, "d", 1, 0, 0.9)])
    rows = {r["g"]: r for r in E.roc_auc(df, ["g"]).collect()}
    assert rows[1]["roc_auc"] == pytest.approx(0.5)
    assert rows[2]["roc_auc"] is None and rows[2]["negatives"] == 0
    assert E.roc_curve(df, ["g"]).where("g = 2").count() == 0


def test_published_confusion_reproduces_published_metrics(spark):
    cells = spark.createDataFrame([(1, 164945, 1094, 32397, 1563)],
                                  "g int, true_negative long, false_positive long, false_negative long, true_positive long")
    r = E.with_rates(cells).collect()[0]
    assert round(r["accuracy"], 4) == 0.8325
    assert round(r["precision"], 4) == 0.5883
    assert round(r["recall"], 4) == 0.0460
    assert round(r["f1"], 4) == 0.0854


def test_zero_denominators_give_zero(spark):
    df = _pred(spark, [(1, "a", 0, 0, 0.1), (1, "b", 0, 0, 0.2)])
    r = E.binary_metrics(df, ["g"]).collect()[0]
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0 and r["roc_auc"] is None


@pytest.mark.parametrize("range_rows", [10, 100_000])
def test_calibration_is_the_best_rising_curve(spark, range_rows):
    draw = random.Random(3)
    rows = [(run, draw.randrange(30) / 29, int(draw.random() < 0.5)) for run in (1, 2) for _ in range(60 * run)]
    rows += [(3, 0.1, 0), (3, 0.2, 1), (3, 0.3, 0), (3, 0.4, 1), (4, 0.5, 1), (4, 0.5, 0)]
    got = E.calibrate(spark.createDataFrame(rows, "run_id long, y_score double, y_true int"), range_rows).collect()
    assert len(got) == len({r[:2] for r in rows})

    def mean(run, low, high):
        labels = [y for r, s, y in rows if r == run and low <= s <= high]
        return sum(labels) / len(labels)

    for r in got:
        scores = sorted({s for run, s, _ in rows if run == r["run_id"]})
        expected = max(min(mean(r["run_id"], low, high) for high in scores if high >= r["y_score"])
                       for low in scores if low <= r["y_score"])
        assert r["calibrated"] == pytest.approx(expected)
    assert sorted(r["calibrated"] for r in got if r["run_id"] == 3) == [0, 0.5, 0.5, 1]


def test_stored_calibration_keeps_the_clicks(spark, data_root):
    for folder in ("sf0.01", "odd"):
        runs = V.calibrate_scores(spark, f"{data_root}/{folder}").groupBy("run_id").agg(
            F.sum(F.col("rows") * F.col("calibrated")).alias("expected"), F.sum("clicks").alias("clicks")).collect()
        assert runs and all(r["expected"] == pytest.approx(r["clicks"]) for r in runs)


def test_shift_between_score_distributions(spark):
    draw = random.Random(5)
    base = [draw.randrange(20) / 20 for _ in range(50)]
    rows = [(g, draw.randrange(10 * g) / 20) for g in (1, 2) for _ in range(30)] + [(3, s) for s in base]
    got = {r["g"]: r["score_shift"] for r in E.distribution_shift(
        spark.createDataFrame(rows, "g int, y_score double"),
        spark.createDataFrame([(s,) for s in base], "y_score double"), ["g"]).collect()}

    def share(scores, limit):
        return sum(s <= limit for s in scores) / len(scores)

    for g in (1, 2, 3):
        own = [s for k, s in rows if k == g]
        assert got[g] == pytest.approx(max(abs(share(own, s) - share(base, s)) for s in own + base))
