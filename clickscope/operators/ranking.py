"""Exact positions and running sums over very large ordered groups.

A window partitioned by a label or a run id alone would put every row of that
group into one task. Instead the sort key is cut into ordered buckets (the
leading bits of a uniform hash, or fixed-width score ranges). Each bucket is
totalled, running sums are taken over the small table of bucket totals, and
those offsets are joined back to a window that runs inside each bucket only.
Every task then sorts at most one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.hashing import HASH_BITS
from clickscope.sources.storage import job_dir

# Buckets per group. Bucket totals stay below 2**16 rows per group, while a
# bucket of a 10**11-row group still holds only about 1.5M rows.
DEFAULT_BUCKET_BITS = 16


def hash_bucket(hash_col: Column | str, bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """Ordered bucket of a ``[0, 2**60)`` hash: its leading ``bits`` bits."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.shiftright(h, HASH_BITS - bits).cast("int")


def unit_bucket(score: Column | str, bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """Ordered bucket of a score in ``[0, 1]``; values outside are clamped."""
    s = F.col(score) if isinstance(score, str) else score
    n = 1 << bits
    return F.least(F.greatest(F.floor(s * n), F.lit(0)), F.lit(n - 1)).cast("int")


def cut_in_order(df: DataFrame, order_cols: Sequence[Column], job: str, out_col: str = "order_range") -> DataFrame:
    """``df`` stored in ranges along ``order_cols`` that hold about as many rows each, numbered by ``out_col``.

    The cuts come from a sample of the sort keys, so values packed closely together still spread over all
    ranges. Rows that tie in all ``order_cols`` share a range. The numbers are stored with the rows, because
    another run over the same rows may cut elsewhere.
    """
    path = f"{job_dir(df.sparkSession, job)}/ranges"
    df.repartitionByRange(*order_cols).withColumn(out_col, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[Column],
    sums: dict[str, Column],
    frame: str = "rows",
) -> DataFrame:
    """Adds inclusive running sums along ``(bucket_col, order_cols)`` within ``group_cols``.

    ``bucket_col`` must be monotone in the order: every row of a lower bucket
    comes before any row of a higher one. ``frame="rows"`` counts row by row
    (positions need a total order); ``frame="range"`` gives tied rows the same
    sum. ``sums`` maps each output name to the expression summed.
    """
    group_cols = list(group_cols)
    keyed = df.withColumns({f"__v_{n}": c for n, c in sums.items()})
    totals = keyed.groupBy(*group_cols, bucket_col).agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums]
    )
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols,
        bucket_col,
        *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in sums],
    )
    inside = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols)
    inside = (
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if frame == "rows"
        else inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = keyed.withColumns({f"__w_{n}": F.sum(f"__v_{n}").over(inside) for n in sums})
    joined = within.join(offsets, on=[*group_cols, bucket_col], how="inner")
    result = joined.withColumns({n: F.col(f"__o_{n}") + F.col(f"__w_{n}") for n in sums})
    helper = [c for c in result.columns if c.startswith(("__v_", "__t_", "__o_", "__w_"))]
    return result.drop(*helper)


def rank_by_hash(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    key_col: str,
    out_col: str = "position",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """0-based position of each row within its group, ordered by hash then key.

    Exact and independent of partitioning; no task sorts more than one hash
    bucket of one group.
    """
    bucket = "__bucket"
    with_bucket = df.withColumn(bucket, hash_bucket(hash_col, bits))
    ranked = running_totals(
        with_bucket,
        group_cols,
        bucket,
        [F.col(hash_col).asc(), F.col(key_col).asc()],
        {out_col: F.lit(1)},
    )
    return ranked.withColumn(out_col, (F.col(out_col) - 1).cast("long")).drop(bucket)
