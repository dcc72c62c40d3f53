"""Preparation operators: validation, quarantine, de-duplication, casts and column selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.time import event_timestamp
from clickscope.schema import DROPPED_IDENTIFIERS, KEY, LABEL, MODELLING_COLUMNS

# Quarantine reasons, checked in this order.
REASON_NULL_LABEL = "null_label"
REASON_BAD_LABEL = "bad_label"
REASON_BAD_HOUR = "bad_hour"


def one_copy_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key. Rows sharing a key are identical copies, so any copy serves.

    The aggregation is combined map-side, so even a key repeated a million
    times reaches the shuffle as one row per partition.
    """
    return df.dropDuplicates([key])


def rejection_reason(label: str | None = LABEL, hour: str = "hour") -> Column:
    """Why a landed row cannot be used, or null for a good row."""
    bad_hour = event_timestamp(hour).isNull()
    if label is None:
        return F.when(bad_hour, F.lit(REASON_BAD_HOUR))
    lab = F.col(label)
    return (
        F.when(lab.isNull(), F.lit(REASON_NULL_LABEL))
        .when(~lab.isin(0, 1), F.lit(REASON_BAD_LABEL))
        .when(bad_hour, F.lit(REASON_BAD_HOUR))
    )


def split_valid(df: DataFrame, label: str | None = LABEL, hour: str = "hour") -> tuple[DataFrame, DataFrame]:
    """``(good rows with event_ts, quarantine(id, reason))``."""
    tagged = df.withColumn("__reason", rejection_reason(label, hour))
    good = tagged.where(F.col("__reason").isNull()).drop("__reason").withColumn("event_ts", event_timestamp(hour))
    bad = tagged.where(F.col("__reason").isNotNull()).select(KEY, F.col("__reason").alias("reason"))
    return good, bad


def landing_quality(df: DataFrame, label: str = LABEL, hour: str = "hour", late_hours: int = 7) -> DataFrame:
    """One row per check of a landed file: copies, bad labels, unparsable hours, late rows."""
    ts = event_timestamp(hour)
    late = ts.isNotNull() & (F.col("received_at") > ts + F.expr(f"INTERVAL {late_hours} HOURS"))
    lab = F.col(label)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(KEY)).alias("distinct_ids"),
        F.count_if(lab.isNull()).alias("null_label"),
        F.count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("bad_label"),
        F.count_if(ts.isNull()).alias("bad_hour"),
        F.count_if(late).alias("late"),
    )
    checks = ["rows", "distinct_ids", "repeated_copies", "null_label", "bad_label", "bad_hour", "late"]
    stats = stats.withColumn("repeated_copies", F.col("rows") - F.col("distinct_ids"))
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in checks)
    return stats.select(F.expr(f"stack({len(checks)}, {pairs}) as (check, rows)"))


def cast_by_role(df: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Label and numeric columns to double, indexed categoricals to text; others unchanged.

    ``roles`` maps column name to role; names compare case-insensitively and
    roles of columns the table lacks are skipped.
    """
    lowered = {k.lower(): v for k, v in roles.items()}
    casts = {}
    for name in df.columns:
        role = lowered.get(name.lower())
        if role in ("label", "numeric"):
            casts[name] = F.col(name).cast("double")
        elif role == "indexed":
            casts[name] = F.col(name).cast("string")
    return df.withColumns(casts)


def select_features(
    df: DataFrame,
    label: str = LABEL,
    key: str = KEY,
    drop: Iterable[str] = (*DROPPED_IDENTIFIERS, "received_at"),
) -> DataFrame:
    """Key, label, then every feature column; identifiers in ``drop`` are left out if present."""
    dropped = {c for c in drop} | {label, key}
    features = [c for c in df.columns if c not in dropped]
    return df.select(key, label, *features)


def complete_cases(df: DataFrame, columns: Sequence[str] = MODELLING_COLUMNS) -> DataFrame:
    """Rows with no null in ``columns`` (NaN in a double column also counts as missing)."""
    present = [c for c in columns if c in df.columns]
    cond = F.lit(True)
    for c in present:
        dtype = df.schema[c].dataType.typeName()
        missing = F.col(c).isNull() | (F.isnan(c) if dtype in ("double", "float") else F.lit(False))
        cond = cond & ~missing
    return df.where(cond)


def preview(df: DataFrame, n: int, order: Sequence[str] = ("received_at", KEY)) -> DataFrame:
    """The first ``n`` rows in a stated order: a distributed table has no first rows of its own."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
