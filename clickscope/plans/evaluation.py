"""Evaluation jobs over stored predictions, the run log and stored explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.hashing import key_hash, salt
from clickscope.operators import evaluation as E
from clickscope.plans.preparation import run_name
from clickscope.sources import csv as csv_source
from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_table

RUN = ["run_id"]
EXPLAINED = ["run_id", "id"]


def scored(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored predictions, one copy per (run, impression)."""
    return read_table(spark, table_dir, "scored_impressions").dropDuplicates(["run_id", "id"])


def run_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The training and search log, one copy per run."""
    return read_table(spark, table_dir, "model_runs").dropDuplicates(["run_id"])


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2 x 2 table of actual against predicted class for every scored run."""
    return E.confusion_matrix(scored(spark, table_dir), RUN)


def binary_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, ROC AUC and the four counts per run, long form."""
    return E.metrics_long(E.binary_metrics(scored(spark, table_dir), RUN), RUN)


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact ROC AUC of each scored run, ties counted half."""
    return E.roc_auc(scored(spark, table_dir), RUN)


def approx_roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC AUC of each run from 1,000 score bins, for very large prediction tables."""
    return E.approx_roc_auc(scored(spark, table_dir), RUN, 1000)


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Full ROC curve of each run, one point per distinct score, with the run's model name."""
    curve = E.roc_curve(scored(spark, table_dir), RUN)
    names = run_log(spark, table_dir).select("run_id", "model")
    return curve.join(names, "run_id", "left").select("run_id", "model", "point", "threshold", "fpr", "tpr")


def error_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and percentage of wrong predictions per run."""
    return E.error_rate(scored(spark, table_dir), RUN)


def worst_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, the five most confident false positives and false negatives."""
    return E.worst_errors(scored(spark, table_dir), RUN, 5)


def leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recorded search configurations ranked by validation AUC within each search."""
    return E.leaderboard(read_table(spark, table_dir, "model_runs"))


def signed_drivers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per explained prediction, the five strongest features toward and away from a click."""
    return E.signed_drivers(read_table(spark, table_dir, "explanations"), EXPLAINED, 5)


def explanation_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each explained prediction's feature weights, strongest first."""
    return E.explanation_table(read_table(spark, table_dir, "explanations"), EXPLAINED)


COMPARISON_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("rows", T.LongType()),
    *[T.StructField(m, T.DoubleType()) for m in ("accuracy", "precision", "recall", "f1", "roc_auc")],
    *[T.StructField(c, T.LongType()) for c in ("true_negative", "false_positive", "false_negative", "true_positive")],
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("predict_seconds", T.DoubleType()),
])


def compare_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Metrics of every scored run side by side with its run-log entry."""
    metrics = E.binary_metrics(predictions, RUN)
    log = runs.select("run_id", "model", "track", "fit_seconds", "predict_seconds")
    return metrics.join(log, "run_id", "left").select(*[f.name for f in COMPARISON_SCHEMA.fields])


def evaluate_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Comparison table of every scored run, written as header CSV and read back under its schema."""
    table = compare_runs(scored(spark, table_dir), run_log(spark, table_dir))
    out = f"{job_dir(spark, 'evaluate_runs', run_name(table_dir))}/comparison"
    csv_source.write_csv(table.coalesce(1), out, compression="none")
    return csv_source.read_csv(spark, out, COMPARISON_SCHEMA)


def tune_threshold(spark: SparkSession, table_dir: str, seed: int = 42) -> DataFrame:
    """Per run the threshold with the best F1 on one half of the rows, and what it gains on the other half.

    Halves are drawn by a seeded hash of the id. Runs for which one half is empty have only ``measured_rows``.
    """
    halves = scored(spark, table_dir).withColumn("__half", key_hash(salt(seed, "threshold"), "id") % 2)
    chosen, rest = F.col("__half") == 0, F.col("__half") == 1
    best = E.best_thresholds(halves.where(chosen), RUN)
    rows = halves.where(rest).join(best, "run_id")
    tuned = rows.withColumn("y_pred", (F.col("y_score") >= F.col("threshold")).cast("int"))
    gained = E.with_rates(E.confusion_counts(tuned, RUN)).select("run_id", "precision", "recall", "f1")
    default = E.with_rates(E.confusion_counts(rows, RUN)).select("run_id", F.col("f1").alias("default_f1"))
    measured = halves.groupBy("run_id").agg(F.count_if(rest).alias("measured_rows"))
    joined = measured.join(best, "run_id", "left").join(gained, "run_id", "left").join(default, "run_id", "left")
    known = F.col("threshold").isNotNull() & (F.col("measured_rows") > 0)
    return joined.select("run_id", F.when(known, F.col("threshold")).alias("threshold"), "measured_rows",
                         *[F.when(known, F.col(c)).alias(c) for c in ("precision", "recall", "f1", "default_f1")])


def calibrate_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's scores mapped to click rates that never fall as the score rises; stored for use when bidding."""
    out = f"{job_dir(spark, 'calibrate_scores', run_name(table_dir))}/mapping"
    E.calibrate(scored(spark, table_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- Reference SQL ------------------------------------------------------------

_SCORED = "(SELECT DISTINCT * FROM scored_impressions)"

_CELLS = f"""
SELECT run_id,
       CAST(count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS BIGINT) AS true_negative,
       CAST(count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS BIGINT) AS false_positive,
       CAST(count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS BIGINT) AS false_negative,
       CAST(count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS BIGINT) AS true_positive
FROM {_SCORED} GROUP BY run_id
"""

# Exact AUC by brute force over all (positive, negative) pairs of a run.
ROC_AUC_SQL = f"""
WITH s AS {_SCORED},
c AS (SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS positives, count(*) FILTER (WHERE y_true = 0) AS negatives
      FROM s GROUP BY run_id),
p AS (SELECT a.run_id, sum(CASE WHEN a.y_score > b.y_score THEN 1.0 WHEN a.y_score = b.y_score THEN 0.5 ELSE 0 END) AS good
      FROM s a JOIN s b ON a.run_id = b.run_id AND a.y_true = 1 AND b.y_true = 0 GROUP BY a.run_id)
SELECT c.run_id, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN good / (positives * negatives) END AS roc_auc
FROM c LEFT JOIN p USING (run_id)
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_CELLS})
SELECT run_id, 0 AS actual, 0 AS predicted, true_negative AS count FROM c UNION ALL
SELECT run_id, 0, 1, false_positive FROM c UNION ALL
SELECT run_id, 1, 0, false_negative FROM c UNION ALL
SELECT run_id, 1, 1, true_positive FROM c
"""

_WIDE = f"""
WITH c AS ({_CELLS}), a AS ({ROC_AUC_SQL}),
w AS (SELECT c.*, a.roc_auc,
  CAST(true_positive + true_negative AS DOUBLE) / nullif(true_positive + true_negative + false_positive + false_negative, 0) AS acc,
  CAST(true_positive AS DOUBLE) / nullif(true_positive + false_positive, 0) AS prec,
  CAST(true_positive AS DOUBLE) / nullif(true_positive + false_negative, 0) AS rec
  FROM c JOIN a USING (run_id))
SELECT run_id, true_negative, false_positive, false_negative, true_positive, roc_auc,
       coalesce(acc, 0) AS accuracy, coalesce(prec, 0) AS precision, coalesce(rec, 0) AS recall,
       coalesce(2 * coalesce(prec, 0) * coalesce(rec, 0) / nullif(coalesce(prec, 0) + coalesce(rec, 0), 0), 0) AS f1,
       true_negative + false_positive + false_negative + true_positive AS rows
FROM w
"""

BINARY_METRICS_SQL = f"""
WITH w AS ({_WIDE})
SELECT run_id, 'accuracy' AS metric, accuracy AS value FROM w UNION ALL
SELECT run_id, 'precision', precision FROM w UNION ALL
SELECT run_id, 'recall', recall FROM w UNION ALL
SELECT run_id, 'f1', f1 FROM w UNION ALL
SELECT run_id, 'roc_auc', roc_auc FROM w UNION ALL
SELECT run_id, 'true_negative', CAST(true_negative AS DOUBLE) FROM w UNION ALL
SELECT run_id, 'false_positive', CAST(false_positive AS DOUBLE) FROM w UNION ALL
SELECT run_id, 'false_negative', CAST(false_negative AS DOUBLE) FROM w UNION ALL
SELECT run_id, 'true_positive', CAST(true_positive AS DOUBLE) FROM w
"""

ROC_CURVE_SQL = f"""
WITH s AS {_SCORED},
t AS (SELECT run_id, count(*) FILTER (WHERE y_true = 1) AS p, count(*) FILTER (WHERE y_true = 0) AS n FROM s GROUP BY run_id),
d AS (SELECT run_id, y_score, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg
      FROM s GROUP BY run_id, y_score),
c AS (SELECT run_id, y_score,
             row_number() OVER (PARTITION BY run_id ORDER BY y_score DESC) AS point,
             sum(pos) OVER (PARTITION BY run_id ORDER BY y_score DESC ROWS UNBOUNDED PRECEDING) AS cp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY y_score DESC ROWS UNBOUNDED PRECEDING) AS cn FROM d),
m AS (SELECT DISTINCT run_id, model FROM model_runs)
SELECT t.run_id, m.model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM t LEFT JOIN m USING (run_id) WHERE p > 0 AND n > 0
UNION ALL
SELECT c.run_id, m.model, CAST(point AS INTEGER), y_score, cn / n, cp / p
FROM c JOIN t USING (run_id) LEFT JOIN m USING (run_id) WHERE p > 0 AND n > 0
"""

ERROR_RATE_SQL = f"""
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE y_pred <> y_true) AS wrong,
       round_even(100.0 * count(*) FILTER (WHERE y_pred <> y_true) / count(*), 2) AS percentage
FROM {_SCORED} GROUP BY run_id
"""

WORST_ERRORS_SQL = f"""
WITH e AS (SELECT *, CASE WHEN y_true = 0 AND y_pred = 1 THEN 'fp' WHEN y_true = 1 AND y_pred = 0 THEN 'fn' END AS error_type
           FROM {_SCORED}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, error_type
                                   ORDER BY CASE WHEN error_type = 'fp' THEN -y_score ELSE y_score END, id) AS rk
      FROM e WHERE error_type IS NOT NULL)
SELECT run_id, error_type, CAST(rk AS INTEGER) AS rank, id, y_score FROM r WHERE rk <= 5
"""

LEADERBOARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_runs WHERE val_auc IS NOT NULL),
g AS (SELECT search, model, any_value(hidden_layers) AS hidden_layers, any_value(step_size) AS step_size,
             any_value(alpha) AS alpha, any_value(max_iter) AS max_iter, count(*) AS n_folds,
             avg(val_auc) AS mean_score, CASE WHEN search = 'cv' THEN stddev_pop(val_auc) END AS std_score,
             sum(fit_seconds) AS fit_seconds
      FROM r GROUP BY search, model)
SELECT *, CAST(rank() OVER (PARTITION BY search ORDER BY mean_score DESC) AS INTEGER) AS rank FROM g
"""

SIGNED_DRIVERS_SQL = """
WITH s AS (SELECT *, CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS direction FROM explanations WHERE weight <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, id, direction ORDER BY abs(weight) DESC, feature) AS rk FROM s)
SELECT run_id, id, direction, CAST(rk AS INTEGER) AS rank, feature, weight FROM r WHERE rk <= 5
"""

EXPLANATION_TABLE_SQL = """
SELECT run_id, id, CAST(row_number() OVER (PARTITION BY run_id, id ORDER BY abs(weight) DESC, feature) AS INTEGER) AS rank,
       feature, weight
FROM explanations
"""

EVALUATE_RUNS_SQL = f"""
WITH w AS ({_WIDE}), m AS (SELECT DISTINCT * FROM model_runs)
SELECT w.run_id, m.model, m.track, w.rows, accuracy, precision, recall, f1, roc_auc,
       true_negative, false_positive, false_negative, true_positive, m.fit_seconds, m.predict_seconds
FROM w LEFT JOIN m USING (run_id)
"""

TUNE_THRESHOLD_SQL = f"""
WITH s AS (SELECT *, CAST(('0x' || substr(md5('42:threshold:' || id), 1, 15)) AS BIGINT) % 2 AS half FROM {_SCORED}),
c AS (SELECT * FROM s WHERE half = 0),
t AS (SELECT DISTINCT run_id, y_score AS t FROM c),
f AS (SELECT t.run_id, t.t, 2.0 * count(*) FILTER (WHERE y_score >= t AND y_true = 1)
             / (count(*) FILTER (WHERE y_score >= t) + count(*) FILTER (WHERE y_true = 1)) AS f1
      FROM t JOIN c ON c.run_id = t.run_id GROUP BY t.run_id, t.t),
b AS (SELECT run_id, t FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, t DESC) = 1),
m AS (SELECT s.run_id, any_value(t) AS threshold, count(*) AS measured_rows,
             count(*) FILTER (WHERE y_score >= t AND y_true = 1) AS tp, count(*) FILTER (WHERE y_score >= t) AS p,
             count(*) FILTER (WHERE y_true = 1) AS y, count(*) FILTER (WHERE y_pred = 1 AND y_true = 1) AS dtp,
             count(*) FILTER (WHERE y_pred = 1) AS dp
      FROM s JOIN b USING (run_id) WHERE half = 1 GROUP BY s.run_id)
SELECT run_id, threshold, measured_rows, coalesce(tp / nullif(p, 0), 0) AS precision, coalesce(tp / nullif(y, 0), 0) AS recall,
       coalesce(2.0 * tp / nullif(p + y, 0), 0) AS f1, coalesce(2.0 * dtp / nullif(dp + y, 0), 0) AS default_f1
FROM m
"""
