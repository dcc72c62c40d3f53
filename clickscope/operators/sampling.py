"""Reproducible samples, splits and folds drawn by a seeded hash of the row key.

All choices depend on ``H(salt, id)`` only, so they do not change with
partitioning, row order, repeated rows or the engine. Exact per-class quotas
never rank a whole class in one task: rows are bucketed by the leading bits of
their hash, bucket sizes are totalled, and only the one bucket per class that
straddles the quota is ranked row by row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.hashing import HASH_SPACE, key_hash, salt
from clickscope.operators.prepare import one_copy_per_key
from clickscope.operators.ranking import DEFAULT_BUCKET_BITS, hash_bucket, rank_by_hash
from clickscope.schema import KEY, LABEL


def labelled_unique(df: DataFrame, label: str = LABEL, key: str = KEY) -> DataFrame:
    """One copy per key, rows without a label dropped."""
    return one_copy_per_key(df.where(F.col(label).isNotNull()), key)


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (a tiny aggregate brought to the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def round_half_even(x: Fraction | float) -> int:
    """Nearest integer, halves to even."""
    d = Decimal(x.numerator) / Decimal(x.denominator) if isinstance(x, Fraction) else Decimal(repr(float(x)))
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def stratified_quotas(counts: Mapping[int, int], size: int) -> dict[int, int]:
    """Rows per class for a sample of ``size``: ``max(1, round_half_even(n_c * f))``, ``f = min(1, size/N)``."""
    total = sum(counts.values())
    if total == 0:
        raise ValueError("cannot sample an empty table")
    f = min(Fraction(1), Fraction(size, total))
    return {c: max(1, round_half_even(n * f)) for c, n in counts.items() if n > 0}


def largest_remainder_quotas(counts: Mapping[int, int], total_quota: int) -> dict[int, int]:
    """Splits ``total_quota`` over classes in proportion to size; leftovers to the largest remainders.

    Ties in remainder go to the smaller class value first.
    """
    n = sum(counts.values())
    base = {c: (total_quota * k) // n for c, k in counts.items()}
    rem = {c: Fraction(total_quota * k, n) - base[c] for c, k in counts.items()}
    left = total_quota - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def mark_smallest(
    df: DataFrame,
    quotas: Mapping[int, int],
    hash_col: str,
    label: str = LABEL,
    key: str = KEY,
    out_col: str = "chosen",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Flags, per class, the ``quotas[class]`` rows of smallest ``(hash, key)``.

    ``df`` must hold one row per key. Whole buckets below the quota boundary
    are chosen and whole buckets above it are not, without any sort; only the
    boundary bucket of each class is ranked.
    """
    spark = df.sparkSession
    quota_df = spark.createDataFrame([(int(c), int(q)) for c, q in quotas.items()], f"{label} int, __quota long")
    bucketed = df.withColumn("__bucket", hash_bucket(hash_col, bits))
    sizes = bucketed.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    status = (
        sizes.withColumn("__cum", F.sum("__n").over(upto))
        .join(F.broadcast(quota_df), label, "left")
        .withColumn("__quota", F.coalesce(F.col("__quota"), F.lit(0)))
        .select(
            label,
            "__bucket",
            F.when(F.col("__cum") <= F.col("__quota"), F.lit("all"))
            .when(F.col("__cum") - F.col("__n") < F.col("__quota"), F.lit("some"))
            .otherwise(F.lit("none"))
            .alias("__status"),
            (F.col("__quota") - (F.col("__cum") - F.col("__n"))).alias("__need"),
        )
    )
    # At most 2**bits buckets per class: a bounded table, safe to broadcast.
    tagged = bucketed.join(F.broadcast(status), [label, "__bucket"], "left")
    settled = tagged.where(F.col("__status") != "some").withColumn(out_col, F.col("__status") == "all")
    boundary = tagged.where(F.col("__status") == "some")
    order = Window.partitionBy(label, "__bucket").orderBy(F.col(hash_col).asc(), F.col(key).asc())
    ranked = boundary.withColumn(out_col, F.row_number().over(order) <= F.col("__need"))
    return settled.unionByName(ranked).select(*df.columns, out_col)


def stratified_sample(
    df: DataFrame,
    size: int,
    seed: int = 42,
    label: str = LABEL,
    key: str = KEY,
) -> DataFrame:
    """A sample of at most ``size`` labelled keys that keeps the class shares.

    Class ``c`` gives its ``max(1, round_half_even(n_c * f))`` rows of smallest
    ``H(seed:sample, key)``; if the quotas add up to more than ``size`` the
    chosen rows with the largest hash are dropped. Fails on empty input.
    """
    unique = labelled_unique(df, label, key)
    quotas = stratified_quotas(class_counts(unique, label), size)
    h = "__h"
    hashed = unique.withColumn(h, key_hash(salt(seed, "sample"), key))
    chosen = mark_smallest(hashed, quotas, h, label, key).where(F.col("chosen")).drop("chosen")
    excess = sum(quotas.values()) - size
    if excess > 0:
        # At most one extra row per class: a top-k of a handful of keys.
        drop = chosen.orderBy(F.col(h).desc(), F.col(key).desc()).limit(excess).select(key)
        chosen = chosen.join(F.broadcast(drop), key, "left_anti")
    return chosen.drop(h)


def stratified_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    label: str = LABEL,
    key: str = KEY,
) -> DataFrame:
    """Train/test split keeping class shares: ``ceil(test_size * N)`` test rows by largest remainder.

    Returns every labelled key once with ``split`` = ``train`` or ``test``.
    """
    unique = labelled_unique(df, label, key)
    counts = class_counts(unique, label)
    n = sum(counts.values())
    quotas = largest_remainder_quotas(counts, math.ceil(Fraction(str(test_size)) * n))
    h = "__h"
    hashed = unique.withColumn(h, key_hash(salt(seed, "split"), key))
    marked = mark_smallest(hashed, quotas, h, label, key, out_col="__test")
    return marked.withColumn("split", F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train"))).drop(
        "__test", h
    )


def side_summary(split_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and label rate of each side of a split."""
    return split_df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("click_rate"))


def exact_threshold(fraction: float) -> int:
    """Smallest integer ``t`` with ``H < fraction * 2**60`` exactly when ``H < t``."""
    bound = Fraction(fraction) * HASH_SPACE
    return math.ceil(bound)


def random_split(df: DataFrame, test_weight: float = 0.2, seed: int = 42, key: str = KEY) -> DataFrame:
    """Unstratified split by a threshold on the key hash: about ``test_weight`` of keys go to test."""
    unique = df.select(key).distinct()
    h = key_hash(salt(seed, "random_split"), key)
    return unique.withColumn(
        "split", F.when(h < F.lit(exact_threshold(test_weight)), F.lit("test")).otherwise(F.lit("train"))
    )


def uniform_sample(df: DataFrame, n: int, seed: int = 42, purpose: str = "background", key: str = KEY) -> DataFrame:
    """Exactly ``min(N, n)`` distinct keys of smallest ``H(seed:purpose, key)``, whole rows.

    Only the key and its hash are shuffled to find the chosen keys; the full
    rows of at most ``n`` keys are then picked with a broadcast semi-join.
    """
    h = key_hash(salt(seed, purpose), key)
    keys = df.select(key).distinct().withColumn("__h", h).orderBy("__h", key).limit(n).select(key)
    return one_copy_per_key(df.join(F.broadcast(keys), key, "left_semi"), key)


def stratified_folds(df: DataFrame, k: int = 3, seed: int = 42, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Fold ``position mod k`` of each labelled key, positions by hash within its class."""
    unique = labelled_unique(df, label, key).select(key, label)
    hashed = unique.withColumn("__h", key_hash(salt(seed, "folds"), key))
    ranked = rank_by_hash(hashed, [label], "__h", key, out_col="__pos")
    return ranked.select(key, label, (F.col("__pos") % k).cast("int").alias("fold"))


def hash_threshold_sample(df: DataFrame, size: int, seed: int = 42, label: str = LABEL, key: str = KEY) -> DataFrame:
    """About ``size`` labelled keys: those with ``H(seed:sample, key) < f * 2**60``, ``f = min(1, size/N)``.

    The filter runs before de-duplication, since all copies of a key share its
    hash; only the sample is de-duplicated.
    """
    labelled = df.where(F.col(label).isNotNull())
    total = labelled.select(key).distinct().count()
    if total == 0:
        return labelled.select(key, label)
    f = min(Fraction(1), Fraction(size, total))
    h = key_hash(salt(seed, "sample"), key)
    return one_copy_per_key(labelled.where(h < F.lit(math.ceil(f * HASH_SPACE))), key).select(key, label)
