"""Evaluation of scored predictions: confusion counts, metrics, ROC curves and AUC.

Every operator takes a predictions table ``(y_true, y_pred, y_score)`` plus
grouping columns (a run, a model, a fold) and evaluates all groups in one job.
The exact AUC and ROC curve need scores in order; they are taken over
distinct scores per group, with running sums bucketed by score range so that
no task ever holds a whole run.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.ranking import DEFAULT_BUCKET_BITS, running_totals, unit_bucket

TRUE, PRED, SCORE = "y_true", "y_pred", "y_score"
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc",
           "true_negative", "false_positive", "false_negative", "true_positive")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(pred: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The four cells per group as ``bigint`` columns, zero cells included."""
    t, p = F.col(TRUE), F.col(PRED)
    return pred.groupBy(*groups).agg(
        F.count_if((t == 0) & (p == 0)).cast("long").alias("true_negative"),
        F.count_if((t == 0) & (p == 1)).cast("long").alias("false_positive"),
        F.count_if((t == 1) & (p == 0)).cast("long").alias("false_negative"),
        F.count_if((t == 1) & (p == 1)).cast("long").alias("true_positive"),
    )


def confusion_matrix(pred: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Long 2 x 2 table: ``(groups, actual, predicted, count)``."""
    cells = confusion_counts(pred, groups)
    return cells.select(
        *groups,
        F.expr(
            "stack(4, 0, 0, true_negative, 0, 1, false_positive, 1, 0, false_negative, 1, 1, true_positive)"
            " as (actual, predicted, count)"
        ),
    )


def with_rates(cells: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and F1 (each 0 on a zero denominator)."""
    tn, fp, fn, tp = (F.col(c) for c in ("true_negative", "false_positive", "false_negative", "true_positive"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return cells.withColumns({
        "rows": tn + fp + fn + tp,
        "accuracy": _ratio(tp + tn, tn + fp + fn + tp),
        "precision": precision,
        "recall": recall,
    }).withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def score_counts(pred: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score (combined map-side)."""
    return pred.groupBy(*groups, SCORE).agg(
        F.count_if(F.col(TRUE) == 1).alias("pos"),
        F.count_if(F.col(TRUE) == 0).alias("neg"),
    )


def roc_auc(pred: DataFrame, groups: Sequence[str], bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ordered right, ties counting half.

    ``(groups, positives, negatives, roc_auc)``; AUC is null when a class is absent.
    """
    return roc_auc_of_counts(score_counts(pred, groups), groups, bits)


def roc_auc_of_counts(counts: DataFrame, groups: Sequence[str], bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """:func:`roc_auc` of rows that were already counted per group and distinct score, as ``pos`` and ``neg``."""
    bucketed = counts.withColumn("__b", unit_bucket(SCORE, bits))
    cum = running_totals(bucketed, groups, "__b", [F.col(SCORE).asc()], {"neg_upto": F.col("neg")})
    per_group = cum.groupBy(*groups).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") + F.col("neg") / 2.0)).alias("__pairs"),
    )
    return per_group.select(
        *groups,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__pairs") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


def approx_roc_auc(pred: DataFrame, groups: Sequence[str], bins: int = 1000) -> DataFrame:
    """AUC per group from at most ``bins`` score bins; pairs inside one bin count half.

    Bins end at the group's own score quantiles, so each holds about as many
    rows however closely scores are packed. One aggregation finds the ends, a
    second one counts; predictions are never sorted. Groups with one class
    only are left out.
    """
    shares = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    ends = pred.groupBy(*groups).agg(F.percentile_approx(SCORE, shares, 20 * bins).alias("__ends"))
    # The number of ends below the score, by halving: at most one row of ends per group is sent out.
    steps = F.array(*[F.lit(2 ** k) for k in reversed(range(bins.bit_length()))])
    b = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.get("__ends", low + step - 1) < F.col(SCORE), low + step).otherwise(low))
    counts = pred.join(F.broadcast(ends), list(groups)).groupBy(*groups, b.alias("__bin")).agg(
        F.count_if(F.col(TRUE) == 1).alias("pos"),
        F.count_if(F.col(TRUE) == 0).alias("neg"),
    )
    below = Window.partitionBy(*groups).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("__neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    per_group = cum.groupBy(*groups).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("__neg_below") + F.col("neg") / 2.0)).alias("__pairs"),
    )
    return per_group.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        *groups, "positives", "negatives",
        (F.col("__pairs") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


def roc_curve(pred: DataFrame, groups: Sequence[str], bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """ROC points per group: point 0 at (0, 0), then one per distinct score, highest first.

    ``(groups, point, threshold, fpr, tpr)``; groups with one class only have no points.
    """
    top = (1 << bits) - 1
    counts = score_counts(pred, groups).withColumn("__b", F.lit(top) - unit_bucket(SCORE, bits))
    cum = running_totals(
        counts, groups, "__b", [F.col(SCORE).desc()],
        {"__point": F.lit(1), "__pos_at": F.col("pos"), "__neg_at": F.col("neg")},
    )
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
    ok = totals.where((F.col("__P") > 0) & (F.col("__N") > 0))
    points = cum.join(ok, list(groups)).select(
        *groups,
        F.col("__point").cast("int").alias("point"),
        F.col(SCORE).alias("threshold"),
        (F.col("__neg_at") / F.col("__N")).alias("fpr"),
        (F.col("__pos_at") / F.col("__P")).alias("tpr"),
    )
    origin = ok.select(*groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                       F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def binary_metrics(pred: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Wide metrics per group: rates, AUC and the four counts."""
    cells = with_rates(confusion_counts(pred, groups))
    auc = roc_auc(pred, groups).select(*groups, "roc_auc")
    return cells.join(auc, list(groups), "left")


def metrics_long(wide: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``(groups, metric, value)``: one row per metric, counts as exact doubles."""
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in METRICS)
    return wide.select(*groups, F.expr(f"stack({len(METRICS)}, {pairs}) as (metric, value)"))


def error_rate(pred: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows, wrong predictions and their percentage (2 decimals, half to even) per group."""
    return pred.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col(PRED) != F.col(TRUE)).cast("long").alias("wrong"),
    ).withColumn("percentage", F.bround(F.col("wrong") * 100.0 / F.col("rows"), 2))


def worst_errors(pred: DataFrame, groups: Sequence[str], n: int = 5, error_type: str = "both",
                 key: str = "id") -> DataFrame:
    """The ``n`` most confident false positives and false negatives per group.

    False positives by score descending, false negatives by score ascending,
    ties by key. Filtering ``row_number <= n`` lets Spark keep a per-partition
    top-n before the shuffle.
    """
    t, p = F.col(TRUE), F.col(PRED)
    kind = F.when((t == 0) & (p == 1), F.lit("fp")).when((t == 1) & (p == 0), F.lit("fn"))
    wanted = ["fp", "fn"] if error_type == "both" else [error_type]
    errors = pred.withColumn("error_type", kind).where(F.col("error_type").isin(*wanted))
    # Signed score so that both kinds sort ascending: -score for fp, score for fn.
    signed = F.when(F.col("error_type") == "fp", -F.col(SCORE)).otherwise(F.col(SCORE))
    order = Window.partitionBy(*groups, "error_type").orderBy(signed.asc(), F.col(key).asc())
    return (
        errors.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(*groups, "error_type", F.col("rank").cast("int"), key, SCORE)
    )


def leaderboard(runs: DataFrame) -> DataFrame:
    """Search configurations ranked by validation AUC (mean over folds for cross-validation).

    ``std_score`` is the population standard deviation over folds for ``cv``
    rows and null otherwise; equal scores share the smallest rank.
    """
    scored = runs.dropDuplicates(["run_id"]).where(F.col("val_auc").isNotNull())
    per_config = scored.groupBy("search", "model").agg(
        F.any_value(F.col("hidden_layers"), True).alias("hidden_layers"),
        F.any_value(F.col("step_size"), True).alias("step_size"),
        F.any_value(F.col("alpha"), True).alias("alpha"),
        F.any_value(F.col("max_iter"), True).alias("max_iter"),
        F.count(F.lit(1)).cast("long").alias("n_folds"),
        F.avg("val_auc").alias("mean_score"),
        F.stddev_pop("val_auc").alias("__std"),
        F.sum("fit_seconds").alias("fit_seconds"),
    )
    order = Window.partitionBy("search").orderBy(F.desc("mean_score"))
    return per_config.select(
        "search", "model", "hidden_layers", "step_size", "alpha", "max_iter", "n_folds", "mean_score",
        F.when(F.col("search") == "cv", F.col("__std")).alias("std_score"),
        "fit_seconds",
        F.rank().over(order).cast("int").alias("rank"),
    )


def signed_drivers(weights: DataFrame, groups: Sequence[str], n: int = 5) -> DataFrame:
    """Per explanation, the ``n`` strongest positive and ``n`` strongest negative weights; zeros left out."""
    w = F.col("weight")
    signed = weights.where(w != 0).withColumn(
        "direction", F.when(w > 0, F.lit("positive")).otherwise(F.lit("negative"))
    )
    order = Window.partitionBy(*groups, "direction").orderBy(F.abs(w).desc(), F.col("feature").asc())
    return (
        signed.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(*groups, "direction", F.col("rank").cast("int"), "feature", "weight")
    )


def explanation_table(weights: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Every weight of each explanation, ranked by absolute weight (ties by feature)."""
    order = Window.partitionBy(*groups).orderBy(F.abs(F.col("weight")).desc(), F.col("feature").asc())
    return weights.select(*groups, F.row_number().over(order).cast("int").alias("rank"), "feature", "weight")


def best_thresholds(pred: DataFrame, groups: Sequence[str], bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``(groups, threshold)``: the score from which on predicting a click has the best F1; ties take the highest."""
    counts = score_counts(pred.where(F.col(SCORE).isNotNull()), groups).withColumn(
        "__b", F.lit((1 << bits) - 1) - unit_bucket(SCORE, bits))
    above = running_totals(counts, groups, "__b", [F.col(SCORE).desc()], {"__tp": F.col("pos"), "__fp": F.col("neg")})
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("__P"))
    f1 = _ratio(2 * F.col("__tp"), F.col("__tp") + F.col("__fp") + F.col("__P"))
    return above.join(totals, list(groups)).groupBy(*groups).agg(
        F.max(F.struct(f1.alias("f1"), F.col(SCORE).alias("at")))["at"].alias("threshold"))


def _pool(group: pd.DataFrame) -> pd.DataFrame:
    """Merges neighbouring blocks of scores until the click rate rises from each to the next.

    ``block`` becomes the lowest score of the merged block, ``rows`` and ``clicks`` its totals. Rates are compared
    as whole numbers, so the result is exact.
    """
    group = group.sort_values("low")
    blocks: list[list] = []
    for low, rows, clicks in zip(group["low"], group["rows"].tolist(), group["clicks"].tolist()):
        blocks.append([low, rows, clicks, 1])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, rows, clicks, parts = blocks.pop()
            blocks[-1][1] += rows
            blocks[-1][2] += clicks
            blocks[-1][3] += parts
    merged = pd.DataFrame(blocks, columns=["block", "rows", "clicks", "parts"])
    merged = merged.loc[merged.index.repeat(merged["parts"])].reset_index(drop=True)
    return group[["run_id", "low"]].reset_index(drop=True).join(merged[["block", "rows", "clicks"]])


def calibrate(pred: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Isotonic calibration: ``(run_id, y_score, rows, clicks, calibrated)`` per run and distinct score.

    Score ranges of about ``range_rows`` distinct scores are solved first, then ranges 256 times as wide on the
    blocks left, down to one range per run. Blocks merged inside a range stay merged in the whole solution, so the
    last step only sees what a run's curve needs. Rows without a score or a label are left out.
    """
    counts = score_counts(pred.where(F.col(SCORE).isNotNull() & F.col(TRUE).isNotNull()), ["run_id"]).select(
        "run_id", SCORE, (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("clicks"))
    blocks = counts.withColumnRenamed(SCORE, "low")
    placed = counts.withColumn("__at", F.col(SCORE))
    for b in range(-(-(counts.count() // range_rows).bit_length() // 8) * 8, -1, -8):
        pooled = blocks.withColumn("__b", unit_bucket("low", b)).groupBy("run_id", "__b").applyInPandas(
            _pool, "run_id long, low double, block double, rows long, clicks long")
        moved = pooled.select("run_id", F.col("low").alias("__at"), F.col("block").alias("__to"))
        placed = placed.join(moved, ["run_id", "__at"]).drop("__at").withColumnRenamed("__to", "__at")
        blocks = pooled.select("run_id", F.col("block").alias("low"), "rows", "clicks").distinct()
    rates = blocks.select("run_id", F.col("low").alias("__at"), (F.col("clicks") / F.col("rows")).alias("calibrated"))
    return placed.join(rates, ["run_id", "__at"]).drop("__at")


def distribution_shift(rows: DataFrame, base: DataFrame, groups: Sequence[str],
                       bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``(groups, score_shift)``: the largest gap between a group's and the base's cumulative score distributions.

    The gap is largest at, or just before, one of the group's own scores. ``rows`` and ``base`` hold ``y_score``.
    """
    near = rows.select(*groups, SCORE).groupBy(*groups, SCORE).agg(F.count(F.lit(1)).alias("n"))
    scores = base.groupBy(SCORE).agg(F.count(F.lit(1)).alias("m")).unionByName(
        near.select(SCORE, F.lit(0).cast("long").alias("m"))).groupBy(SCORE).agg(F.sum("m").alias("m"))
    below = running_totals(scores.withColumn("__b", unit_bucket(SCORE, bits)), [], "__b", [F.col(SCORE).asc()],
                           {"m_upto": F.col("m")}).select(SCORE, "m", "m_upto")
    upto = running_totals(near.withColumn("__b", unit_bucket(SCORE, bits)), groups, "__b", [F.col(SCORE).asc()],
                          {"n_upto": F.col("n")})
    sizes = near.groupBy(*groups).agg(F.sum("n").alias("n_all"))
    m_all = base.agg(F.count(F.lit(1))).scalar()
    at = F.abs(F.col("n_upto") / F.col("n_all") - F.try_divide(F.col("m_upto"), m_all))
    before = F.abs((F.col("n_upto") - F.col("n")) / F.col("n_all") - F.try_divide(F.col("m_upto") - F.col("m"), m_all))
    return upto.join(below, SCORE).join(sizes, list(groups)).groupBy(*groups).agg(
        F.max(F.greatest(at, before)).alias("score_shift"))
