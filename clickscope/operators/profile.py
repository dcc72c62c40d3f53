"""Profiling operators: the tables behind every chart of an impression table.

Each operator is one or two aggregations over the whole input. Wide per-column
statistics are computed in a single pass (one ``agg`` with an expression per
column) or by unpivoting into ``(column_name, value)`` pairs, whose grouping
is combined map-side before the shuffle, so a value holding a third of all
rows costs one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.ranking import running_totals

OTHER = "OTHER"


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, missing_count, rows)``: nulls (and NaN) per column, in one pass."""
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)],
    )
    pairs = ", ".join(f"'{n}', m{i}" for i, n in enumerate(names))
    return wide.select(
        F.col("__rows").alias("rows"),
        F.expr(f"stack({len(names)}, {pairs}) as (column_name, missing_count)"),
    ).select("column_name", "missing_count", "rows")


def value_counts(df: DataFrame, columns: Sequence[str], keep_null: bool = True) -> DataFrame:
    """``(column_name, value, count)``: rows per value of each column, values as text.

    Integers become plain decimal text. With ``keep_null`` a null value is a
    value of its own.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = text.unpivot([], list(columns), "column_name", "value")
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, n_unique)``: exact distinct non-null values per column."""
    counts = value_counts(df, columns, keep_null=False)
    return counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))


def schema_report(df: DataFrame) -> DataFrame:
    """Type, missing count and rate, and distinct count of every column."""
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString().lower(), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, dtype string, ordinal int",
    )
    missing = missing_counts(df)
    distinct = distinct_counts(df, df.columns)
    report = (
        F.broadcast(types)
        .join(missing, "column_name")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            "dtype",
            F.col("missing_count").alias("missing_values"),
            F.when(F.col("rows") > 0, F.bround(F.col("missing_count") / F.col("rows"), 4))
            .otherwise(F.lit(0.0))
            .alias("missing_rate"),
            F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
        )
    )
    order = Window.orderBy(F.desc("missing_rate"), F.desc("n_unique"), F.asc("column_name"))
    return report.withColumn("rank", F.row_number().over(order).cast("int"))


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count per column, ascending, with the grand total on every row."""
    missing = missing_counts(df)
    total = Window.partitionBy()
    order = Window.orderBy(F.asc("missing_count"), F.asc("column_name"))
    return missing.select(
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.sum("missing_count").over(total).cast("long").alias("total_missing"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def _integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def exact_quartiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """``(column_name, p25, p50, p75)``: exact quantiles by linear interpolation.

    Works on per-value counts, so memory follows the distinct values of a
    column, never its rows. Running counts over the distinct values (bucketed
    by the value's high bits, so no task sorts a whole column) tell which
    values sit at positions ``floor(q*(n-1))`` and ``ceil(q*(n-1))``.
    """
    long = (
        df.select(*[F.col(c).cast("long").alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull())
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("__bucket", F.shiftright(F.col("value"), 16))
    cum = running_totals(counts, ["column_name"], "__bucket", [F.col("value").asc()], {"upto": F.col("n")})
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    cum = cum.join(totals, "column_name").select(
        "column_name",
        "value",
        (F.col("upto") - F.col("n")).alias("first_pos"),
        (F.col("upto") - 1).alias("last_pos"),
        "total",
    )
    aggs = []
    for q in qs:
        pos = F.lit(q) * (F.col("total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        lo_val = F.max(F.when((F.col("first_pos") <= lo) & (F.col("last_pos") >= lo), F.col("value")))
        hi_val = F.max(F.when((F.col("first_pos") <= hi) & (F.col("last_pos") >= hi), F.col("value")))
        frac = F.max(pos - lo)
        aggs.append((lo_val + (hi_val - lo_val) * frac).cast("double").alias(f"p{int(round(q * 100))}"))
    return cum.groupBy("column_name").agg(*aggs)


def describe(df: DataFrame) -> DataFrame:
    """Moments, extremes and exact quartiles of integer columns; count, distinct, mode of text.

    Other columns (timestamps) get their count and distinct count only.
    """
    ints = _integer_columns(df)
    texts = _string_columns(df)
    others = [c for c in df.columns if c not in ints and c not in texts]
    names = df.columns

    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    counts = df.agg(*[F.count(c).alias(c) for c in names]).select(
        F.expr(f"stack({len(names)}, {pairs}) as (column_name, count)")
    )
    kinds = df.sparkSession.createDataFrame(
        [(c, c in ints, c in texts) for c in names], "column_name string, is_int boolean, is_text boolean"
    )
    out = counts.join(F.broadcast(kinds), "column_name")
    if ints:
        moments = df.agg(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.avg(c).alias("mean"),
                    F.stddev_samp(c).alias("std"),
                    F.min(c).cast("double").alias("min"),
                    F.max(c).cast("double").alias("max"),
                ).alias(c)
                for c in ints
            ]
        ).select(F.explode(F.array(*[F.col(f"`{c}`") for c in ints])).alias("s")).select("s.*")
        out = out.join(moments, "column_name", "left").join(exact_quartiles(df, ints), "column_name", "left")
    else:
        out = out.withColumns({n: F.lit(None).cast("double") for n in ("mean", "std", "min", "max", "p25", "p50", "p75")})
    if texts or others:
        vc = value_counts(df, texts + others, keep_null=False)
        top_order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
        n_unique = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))
        tops = (
            vc.withColumn("__r", F.row_number().over(top_order))
            .where(F.col("__r") == 1)
            .select("column_name", F.col("value").alias("top"), F.col("count").alias("freq"))
        )
        out = out.join(n_unique, "column_name", "left").join(tops, "column_name", "left")
    else:
        out = out.withColumns({"n_unique": F.lit(None).cast("long"), "top": F.lit(None).cast("string"),
                               "freq": F.lit(None).cast("long")})
    has = F.col("count") > 0
    return out.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        *[F.when(F.col("is_int") & has, F.col(n)).cast("double").alias(n)
          for n in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        F.when(~F.col("is_int") & has, F.col("n_unique")).cast("long").alias("n_unique"),
        F.when(F.col("is_text") & has, F.col("top")).alias("top"),
        F.when(F.col("is_text") & has, F.col("freq")).cast("long").alias("freq"),
    )


def approx_describe(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min, max and sketch-based quartiles of integer columns, in one pass.

    The quantile sketch keeps a bounded summary per column, so no value is
    sorted; rank error is at most ``1/accuracy`` of the count.
    """
    cols = list(columns) if columns is not None else _integer_columns(df)
    wide = df.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.min(c).cast("double").alias("min"),
                F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias("q"),
                F.max(c).cast("double").alias("max"),
            ).alias(c)
            for c in cols
        ]
    )
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.*")) for c in cols])).alias("s")
    ).select("s.*")
    has = F.col("count") > 0
    return long.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        F.when(has, F.col("mean")).alias("mean"),
        F.when(has, F.col("min")).alias("min"),
        F.when(has, F.col("q")[0]).cast("double").alias("p25"),
        F.when(has, F.col("q")[1]).cast("double").alias("p50"),
        F.when(has, F.col("q")[2]).cast("double").alias("p75"),
        F.when(has, F.col("max")).alias("max"),
    )


def label_distribution(df: DataFrame, label: str = "click") -> DataFrame:
    """Rows per label value (null included), shares and the negative-to-positive ratio."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    total = F.sum("count").over(everything)
    neg = F.sum(F.when(F.col(label) == 0, F.col("count"))).over(everything)
    pos = F.sum(F.when(F.col(label) == 1, F.col("count"))).over(everything)
    return counts.select(
        F.col(label),
        F.col("count").cast("long").alias("count"),
        F.bround(F.col("count") / total, 4).alias("share"),
        F.bround(F.col("count") * 100.0 / total, 2).alias("percentage"),
        F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos).alias("neg_pos_ratio"),
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column, largest first."""
    order = Window.orderBy(F.desc("n_unique"), F.asc("column_name"))
    present = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = F.broadcast(present).join(distinct_counts(df, columns), "column_name", "left")
    return counts.select(
        "column_name",
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
    ).withColumn("rank", F.row_number().over(order).cast("int"))


def top_values(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """``(column_name, rank, value, count)``: the ``n`` most frequent values of each column.

    Null counts as a value; ties by value ascending, null last. The
    ``row_number <= n`` filter becomes a per-partition top-k before the
    shuffle, so a long tail never reaches one task.
    """
    vc = value_counts(df, columns, keep_null=True)
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return (
        vc.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"))
    )


def capped_vocabulary(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """From value counts, the kept values: the ``top_n`` most frequent non-null values per column."""
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (
        counts.where(F.col("value").isNotNull())
        .withColumn("__r", F.row_number().over(order))
        .where(F.col("__r") <= top_n)
        .drop("__r")
    )


def capping_coverage(df: DataFrame, columns: Sequence[str], top_n: int = 100) -> DataFrame:
    """How much each column loses when capped to its ``top_n`` most frequent values."""
    counts = value_counts(df, columns, keep_null=True)
    kept = capped_vocabulary(counts, top_n).select("column_name", "value", F.lit(True).alias("kept"))
    flagged = counts.join(kept, ["column_name", "value"], "left")
    becomes_other = F.col("kept").isNull() | (F.col("value") == F.lit(OTHER))
    stats = flagged.groupBy("column_name").agg(
        F.count(F.col("value")).alias("n_unique"),
        F.count_if(F.col("kept").isNotNull() & (F.col("value") != F.lit(OTHER))).alias("kept_values"),
        F.sum(F.when(becomes_other, F.col("count")).otherwise(0)).alias("other_rows"),
        F.sum("count").alias("rows"),
    )
    return stats.select(
        "column_name",
        F.col("n_unique").cast("long"),
        (F.col("kept_values") + F.when(F.col("other_rows") > 0, 1).otherwise(0)).cast("long").alias("n_unique_capped"),
        F.col("other_rows").cast("long"),
        (F.col("other_rows") / F.col("rows")).alias("other_share"),
    )


def high_cardinality(df: DataFrame, columns: Sequence[str], threshold: int = 100, top_n: int = 100,
                     rsd: float = 0.02) -> DataFrame:
    """Sketch-estimated distinct counts, a flag above ``threshold``, and the count after capping.

    The estimates come from one HyperLogLog pass over all columns. The capped
    count re-estimates the capped column, whose values are the kept vocabulary
    plus ``OTHER``.
    """
    approx = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    approx_long = approx.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, approx_unique)"))
    coverage = capping_coverage(df, columns, top_n).select("column_name", "n_unique_capped")
    return approx_long.join(coverage, "column_name", "left").select(
        "column_name",
        F.col("approx_unique").cast("long"),
        (F.col("approx_unique") > threshold).alias("is_high"),
        F.coalesce(F.col("n_unique_capped"), F.lit(0)).cast("long").alias("approx_unique_capped"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 25) -> DataFrame:
    """Equal-width bins per column, nulls dropped, last bin closed, empty bins kept.

    A constant column spans its value plus and minus 0.5. Bounds come from one
    aggregate; the per-column range table is tiny and is broadcast.
    """
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "x")
        .where(F.col("x").isNotNull())
    )
    bounds = long.groupBy("column_name").agg(F.min("x").alias("a0"), F.max("x").alias("b0"))
    bounds = bounds.select(
        "column_name",
        F.when(F.col("a0") == F.col("b0"), F.col("a0") - 0.5).otherwise(F.col("a0")).alias("a"),
        F.when(F.col("a0") == F.col("b0"), F.col("b0") + 0.5).otherwise(F.col("b0")).alias("b"),
    )
    binned = long.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.least(F.floor(F.lit(float(bins)) * (F.col("x") - F.col("a")) / (F.col("b") - F.col("a"))),
                F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("b") - F.col("a")) / F.lit(float(bins))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        (F.col("a") + F.col("bin") * width).alias("lower"),
        (F.col("a") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def rate_by_group(df: DataFrame, group_col: str, label: str = "click") -> DataFrame:
    """``volume`` (rows with a label), ``clicks`` and ``ctr`` per non-null group value."""
    return (
        df.where(F.col(group_col).isNotNull() & F.col(label).isNotNull())
        .groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("volume"), F.sum(label).cast("long").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("volume"))
    )


def mark_below_median(rates: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``below_median``: ctr strictly below the unweighted median of the groups' ctr."""
    w = Window.partitionBy(*partition_cols)
    return rates.withColumn("below_median", F.col("ctr") < F.median("ctr").over(w))


def ctr_by_category(df: DataFrame, columns: Sequence[str], label: str = "click") -> DataFrame:
    """ctr and volume per value of each column, marking values below the column's median ctr."""
    long = (
        df.select(label, *[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot([label], list(columns), "column_name", "category")
        .where(F.col("category").isNotNull() & F.col(label).isNotNull())
    )
    rates = (
        long.groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("volume"), F.sum(label).cast("long").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("volume"))
    )
    order = Window.partitionBy("column_name").orderBy(F.asc("ctr"), F.asc("category"))
    return mark_below_median(rates, ["column_name"]).withColumn("rank", F.row_number().over(order).cast("int"))


def top_volume_ctr(df: DataFrame, columns: Sequence[str], n: int = 10, label: str = "click") -> DataFrame:
    """The ``n`` values of each column with most labelled rows, with their ctr."""
    long = (
        df.select(label, *[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot([label], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull() & F.col(label).isNotNull())
    )
    rates = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("volume"), F.sum(label).cast("long").alias("clicks")
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("volume"), F.asc("value"))
    return (
        rates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(
            "column_name",
            F.col("rank").cast("int"),
            "value",
            F.col("volume").cast("long"),
            "clicks",
            (F.col("clicks") / F.col("volume")).alias("ctr"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair over rows where both are non-null; lower triangle with diagonal.

    All pairs come from one aggregate of co-moments; a pair with fewer than two
    rows or zero variance gets null instead of an error.
    """
    cols = list(columns)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[: i + 1]:
            k = len(pairs)
            pairs.append((a, b))
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_count(y, x).alias(f"n{k}"),
                F.regr_sxy(y, x).alias(f"sxy{k}"),
                F.regr_sxx(y, x).alias(f"sxx{k}"),
                F.regr_syy(y, x).alias(f"syy{k}"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{p}{k}") for p in ("n", "sxy", "sxx", "syy"))
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.when(ok, value).alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dataset_summary(df: DataFrame, label: str = "click") -> DataFrame:
    """One row: rows, overall ctr, column counts by kind and missing cells."""
    fields = df.schema.fields
    n_text = sum(isinstance(f.dataType, T.StringType) for f in fields)
    n_num = sum(isinstance(f.dataType, T.NumericType) for f in fields)
    missing = sum((F.count_if(_is_missing(df, f.name)) for f in fields), F.lit(0))
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(label).alias("ctr"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
        F.lit(n_text).cast("int").alias("n_text_columns"),
        F.lit(n_num).cast("int").alias("n_numeric_columns"),
        missing.cast("long").alias("missing_cells"),
    )


def narrow_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Smallest signed integer type holding each integer column's values."""
    cols = list(columns) if columns is not None else _integer_columns(df)
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(*[F.struct(F.min(c).cast("long").alias("lo"), F.max(c).cast("long").alias("hi")).alias(c)
                    for c in cols])
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(current[c]).alias("current"),
                                     F.col(f"`{c}`.lo").alias("min_value"), F.col(f"`{c}`.hi").alias("max_value"))
                            for c in cols])).alias("s")
    ).select("s.*")

    def fits(lo: int, hi: int) -> Column:
        return (F.col("min_value") >= lo) & (F.col("max_value") <= hi)

    narrowed = (
        F.when(F.col("min_value").isNull(), F.col("current"))
        .when(fits(-(1 << 7), (1 << 7) - 1), F.lit("tinyint"))
        .when(fits(-(1 << 15), (1 << 15) - 1), F.lit("smallint"))
        .when(fits(-(1 << 31), (1 << 31) - 1), F.lit("int"))
        .otherwise(F.lit("bigint"))
    )
    return long.select("column_name", "min_value", "max_value", narrowed.alias("narrowed_type"))


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with count, share and rank.

    One aggregation, combined map-side, so the hot keys themselves cost one row
    per partition. The row total is a scalar subquery, and at most
    ``1 / min_share`` keys survive the filter, so the final ordering is tiny.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    hot = counts.where(F.col("est_count") >= F.lit(min_share) * total)
    order = Window.orderBy(F.desc("est_count"), F.asc(key))
    return hot.select(
        key,
        F.col("est_count").cast("long"),
        (F.col("est_count") / total).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
