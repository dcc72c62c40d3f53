"""Where models fail, and which columns would help them together.

``error_segments`` breaks every scored run down by the values of each model column. ``feature_crosses`` tests all pairs of
those columns as candidates for new features. Both count values first and rank scores afterwards, so a site that holds
a third of all rows reaches the shuffle as one row per task and distinct score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.time import with_time_features
from clickscope.operators import evaluation as E
from clickscope.operators.prepare import one_copy_per_key
from clickscope.operators.sampling import labelled_unique
from clickscope.plans.evaluation import scored
from clickscope.plans.features import WHOLE_TABLE_CATEGORICALS, test_flag
from clickscope.plans.profiling import IMPRESSIONS_WITH_TIME_SQL
from clickscope.schema import MODEL_CATEGORICALS
from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_impressions

SEGMENT = ["run_id", "column_name", "__value"]
MIN_TRAIN_ROWS = 20
MIN_PARTITIONS = 8
# Rows whose pairs of values are counted together.
BLOCK_ROWS = 500_000


def value_key(value: Column) -> Column:
    """``value`` as text that is never null, so that null is a value of its own in groups and joins."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def segment_errors(predictions: DataFrame, impressions: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows, clicks, mean score, errors and AUC of each run within every value of ``columns``.

    Predictions without an impression are left out. Null values form a segment whose ``value`` is null. The AUC is null
    where a segment has one class only.
    """
    known = predictions.select("run_id", "id", E.TRUE, E.PRED, E.SCORE).join(impressions.select("id", *columns), "id")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value_key(F.col(c)).alias("__value")) for c in columns])
    long = known.select("run_id", E.TRUE, E.PRED, E.SCORE, F.inline(pairs))
    true, wrong = F.col(E.TRUE), F.col(E.TRUE) != F.col(E.PRED)
    totals = long.groupBy(*SEGMENT).agg(
        F.count("*").alias("rows"), F.count_if(true == 1).alias("clicks"), F.avg(E.SCORE).alias("mean_score"),
        F.count_if(wrong & (true == 0)).alias("false_positives"), F.count_if(wrong & (true == 1)).alias("false_negatives"))
    ranked = E.roc_auc(long, SEGMENT).select(*SEGMENT, "roc_auc")
    return totals.join(ranked, SEGMENT).select(
        "run_id", "column_name", F.when(F.col("__value") != "", F.substring("__value", 2, 1 << 30)).alias("value"),
        "rows", "clicks", "mean_score", "false_positives", "false_negatives", "roc_auc")


def error_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each scored run fails: its errors and ranking quality per site, app, device, ad code and part of the day."""
    impressions = with_time_features(one_copy_per_key(read_impressions(spark, table_dir)))
    return segment_errors(scored(spark, table_dir), impressions, WHOLE_TABLE_CATEGORICALS)


def _count_crosses(pairs: list[tuple[int, int]], columns: int):
    """Counts each pair of values in blocks of rows, as arrays, so that no row is copied for every pair of columns."""

    def count(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        # Rows of a kind agree in click and side.
        kinds, kind = np.unique(table["click"].to_numpy().astype(np.int64) * 2 + table["__test"].to_numpy(), return_inverse=True)
        codes = [np.unique(table[f"__{i}"].to_numpy(), return_inverse=True) for i in range(columns)]
        for n, (a, b) in enumerate(pairs):
            (values_a, at_a), (values_b, at_b) = codes[a], codes[b]
            key = (at_a * len(values_b) + at_b) * len(kinds) + kind
            if len(values_a) * len(values_b) * len(kinds) <= 4 * len(key):
                counts = np.bincount(key)
                found = np.flatnonzero(counts)
                counts = counts[found]
            else:
                found, counts = np.unique(key, return_counts=True)
            cross, which = np.divmod(found, len(kinds))
            starts = np.flatnonzero(np.concatenate(([True], cross[1:] != cross[:-1])))
            test, click = kinds[which] & 1 == 1, kinds[which] >> 1
            sums = [np.add.reduceat(counts * part, starts) for part in (~test, ~test * click, test & (click == 1), test & (click == 0))]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
                np.full(len(starts), n, np.int32), values_a[cross[starts] // len(values_b)], values_b[cross[starts] % len(values_b)],
                *sums)], names=["pair", "value_a", "value_b", "n", "clicks", "pos", "neg"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield from count(held)
                held, n = [], 0
        if n:
            yield from count(held)

    return run


def crossed_aucs(rows: DataFrame, columns: tuple[str, ...], is_test: Column, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """How well the click rates of two columns' combined values rank test rows, against each column alone.

    ``column_a, column_b, auc_a, auc_b, pair_auc``, one row per pair, also where there are no rows. Rates come from
    training rows; values with fewer than ``min_rows`` of them share one rate. An AUC is null if a class is absent
    among the test rows.
    """
    # Values travel as 64-bit hashes: one row meets every pair of columns, and texts would dominate the work.
    hashed = rows.select("click", is_test.alias("__test"), *[F.xxhash64(value_key(F.col(c))).alias(f"__{i}")
                                                             for i, c in enumerate(columns)])
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    # Counted once and stored: pools, rates and ranks all follow from these counts.
    path = f"{job_dir(rows.sparkSession, 'crossed_values')}/counts"
    hashed.mapInArrow(_count_crosses(pairs, len(columns)), "pair int, value_a long, value_b long, n long, clicks long, pos long, neg long").groupBy(
        "pair", "value_a", "value_b").agg(*[F.sum(c).alias(c) for c in ("n", "clicks", "pos", "neg")]).write.parquet(path)
    counts = rows.sparkSession.read.parquet(path)
    rare = F.col("n") < min_rows
    pools = counts.groupBy("pair").agg(F.coalesce(
        F.try_divide(F.sum(F.when(rare, F.col("clicks"))), F.sum(F.when(rare, F.col("n")))),
        F.try_divide(F.sum("clicks"), F.sum("n")), F.lit(0.0)).alias("pool_rate"))
    # One row per pair of columns.
    rates = counts.join(F.broadcast(pools), "pair").groupBy(
        "pair", F.when(rare, F.col("pool_rate")).otherwise(F.col("clicks") / F.col("n")).alias(E.SCORE)).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    aucs = {r["pair"]: r["roc_auc"] for r in E.roc_auc_of_counts(rates, ["pair"]).collect()}
    alone = {a: aucs.get(n) for n, (a, b) in enumerate(pairs) if a == b}
    return rows.sparkSession.createDataFrame(
        [(columns[a], columns[b], alone[a], alone[b], aucs.get(n)) for n, (a, b) in enumerate(pairs) if a < b],
        "column_a string, column_b string, auc_a double, auc_b double, pair_auc double")


def feature_crosses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of columns whose combined value predicts clicks better than either alone: candidates for new features."""
    impressions = read_impressions(spark, table_dir).select("id", "click", "hour", *MODEL_CATEGORICALS)
    # Few files may hold many rows.
    n = MIN_PARTITIONS + impressions.count() // BLOCK_ROWS
    rows = with_time_features(labelled_unique(impressions.repartition(n, "id")))
    return crossed_aucs(rows, WHOLE_TABLE_CATEGORICALS, test_flag())


# --- Reference SQL ------------------------------------------------------------

_TIMED = f"SELECT DISTINCT * FROM ({IMPRESSIONS_WITH_TIME_SQL}) t"
_LONG = " UNION ALL ".join(f"SELECT *, {n} AS place, '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM u"
                           for n, c in enumerate(WHOLE_TABLE_CATEGORICALS))


def _auc_sql(source: str, groups: str) -> str:
    """AUC per group of ``source`` with ``y_true`` and ``y_score``, from the average ranks of clicks."""
    return f"""
SELECT {groups}, CASE WHEN min(y_true) = 0 AND max(y_true) = 1
       THEN (sum(r) FILTER (WHERE y_true = 1) - sum(y_true) * (sum(y_true) + 1) / 2.0)
            / (sum(y_true) * (count(*) - sum(y_true))) END AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY y_score)
                + (count(*) OVER (PARTITION BY {groups}, y_score) - 1) / 2.0 AS r FROM {source}) x
GROUP BY {groups}"""


ERROR_SEGMENTS_SQL = f"""
WITH u AS (SELECT s.*, i.* EXCLUDE (id) FROM (SELECT DISTINCT * FROM scored_impressions) s JOIN ({_TIMED}) i USING (id)),
l AS ({_LONG}),
a AS ({_auc_sql('l', 'run_id, column_name, value')})
SELECT l.run_id, l.column_name, l.value, count(*) AS rows, count(*) FILTER (WHERE y_true = 1) AS clicks,
       avg(y_score) AS mean_score, count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS false_positives,
       count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS false_negatives, any_value(a.roc_auc) AS roc_auc
FROM l JOIN a ON l.run_id = a.run_id AND l.column_name = a.column_name AND l.value IS NOT DISTINCT FROM a.value
GROUP BY l.run_id, l.column_name, l.value
"""

FEATURE_CROSSES_SQL = f"""
WITH u AS (SELECT *, CAST('0x' || substr(md5('42:split:' || id), 1, 15) AS BIGINT) % 5 = 0 AS is_test
           FROM ({_TIMED}) WHERE click IS NOT NULL),
l AS ({_LONG}),
p AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS va, b.value AS vb, a.click, a.is_test
      FROM l a JOIN l b ON a.id = b.id AND a.place <= b.place),
g AS (SELECT column_a, column_b, va, vb, count(*) FILTER (WHERE NOT is_test) AS n,
             coalesce(sum(click) FILTER (WHERE NOT is_test), 0) AS c FROM p GROUP BY ALL),
o AS (SELECT column_a, column_b, sum(c) FILTER (WHERE n < 20) / nullif(sum(n) FILTER (WHERE n < 20), 0) AS pool,
             sum(c) / sum(n) AS overall FROM g GROUP BY ALL),
s AS (SELECT p.column_a, p.column_b, p.click AS y_true, CASE WHEN n < 20 THEN coalesce(pool, overall) ELSE c / n END AS y_score
      FROM p JOIN g ON p.column_a = g.column_a AND p.column_b = g.column_b AND p.va IS NOT DISTINCT FROM g.va
                   AND p.vb IS NOT DISTINCT FROM g.vb
      JOIN o ON p.column_a = o.column_a AND p.column_b = o.column_b WHERE is_test AND p.click IN (0, 1)),
r AS ({_auc_sql('s', 'column_a, column_b')})
SELECT r.column_a, r.column_b, a.roc_auc AS auc_a, b.roc_auc AS auc_b, r.roc_auc AS pair_auc
FROM r JOIN r a ON a.column_a = r.column_a AND a.column_b = r.column_a
       JOIN r b ON b.column_a = r.column_b AND b.column_b = r.column_b
WHERE r.column_a <> r.column_b
"""
