"""Category encoders: capping, indexing, one-hot with an infrequent slot, target encoding, scaling.

Fitted encoders learn from training rows only and then apply to any rows.
Vocabularies that are bounded by construction (at most ``top_n`` kept values,
at most ``max_categories`` one-hot slots) are small enough to keep in the
model itself; the target-encoding map, which grows with the distinct values
of a wide code, stays a DataFrame and is applied by a join.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.profile import capped_vocabulary, value_counts
from clickscope.sources.storage import shared_dir

OTHER = "OTHER"
NULL_TEXT = "null"
# Encoded values that may be sent to every executor, at most about 50 MB of short codes and numbers.
BROADCAST_VALUES = 500_000


def as_text(c: str) -> Column:
    """A category as text: integers in plain decimal, strings unchanged."""
    return F.col(c).cast("string")


# --- Capping -------------------------------------------------------------------


class _HasTopN(Params):
    topN = Param(Params._dummy(), "topN", "values kept per column", typeConverter=TypeConverters.toInt)


class _HasKept(Params):
    keptValues = Param(Params._dummy(), "keptValues", "JSON object: column -> kept values",
                       typeConverter=TypeConverters.toString)


class CategoryCapper(Estimator, HasInputCols, _HasTopN, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the ``topN`` most frequent non-null values of each column (ties by value); the rest become OTHER.

    Columns are read as text. One pass counts every column's values
    (combined map-side); a per-column top-n keeps the vocabulary at most
    ``topN`` values per column.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, topN: int = 100):
        super().__init__()
        self._setDefault(topN=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryCapperModel":
        cols = self.getInputCols()
        vocab = capped_vocabulary(value_counts(dataset, cols, keep_null=False), self.getOrDefault(self.topN))
        kept: dict[str, list[str]] = {c: [] for c in cols}
        for r in vocab.select("column_name", "value").collect():
            kept[r["column_name"]].append(r["value"])
        model = CategoryCapperModel(inputCols=cols, keptValues=json.dumps(kept, sort_keys=True))
        return self._copyValues(model)


class CategoryCapperModel(Model, HasInputCols, _HasTopN, _HasKept, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces values outside each column's kept set, and null, by OTHER; output is text."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, keptValues: str = "{}", topN: int = 100):
        super().__init__()
        self._setDefault(topN=100, keptValues="{}")
        self._set(**self._input_kwargs)

    def kept(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.keptValues))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = self.kept()
        return dataset.withColumns({
            c: F.when(as_text(c).isin(kept.get(c, [])), as_text(c)).otherwise(F.lit(OTHER))
            for c in self.getInputCols()
        })


# --- Indexing -----------------------------------------------------------------


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, count, index)``: distinct non-null values by count desc, value asc, from 0."""
    counts = value_counts(df, columns, keep_null=False)
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


# --- One-hot with an infrequent slot -----------------------------------------


class _HasOneHotParams(Params):
    minFrequency = Param(Params._dummy(), "minFrequency", "rows a value needs to get its own slot",
                         typeConverter=TypeConverters.toInt)
    maxCategories = Param(Params._dummy(), "maxCategories", "slot cap per column, infrequent slot included",
                          typeConverter=TypeConverters.toInt)
    frequentValues = Param(Params._dummy(), "frequentValues", "JSON object: column -> [frequent values, has infrequent]",
                           typeConverter=TypeConverters.toString)


def one_hot(place: Column, slots: int) -> Column:
    """An array of ``slots`` zeros with 1.0 at ``place``, which counts from 1; 0 leaves it all zeros.

    However many slots there are, this is one small expression. One condition per slot makes code so long that the
    JVM never compiles it.
    """
    place = place.cast("int")
    # A negative count repeats nothing.
    return F.concat(F.array_repeat(F.lit(0.0), place - 1), F.array_repeat(F.lit(1.0), F.least(place, F.lit(1))),
                    F.array_repeat(F.lit(0.0), F.lit(slots) - place))


def _null_as_text(c: str) -> Column:
    return F.coalesce(as_text(c), F.lit(NULL_TEXT))


class InfrequentOneHot(Estimator, HasInputCols, _HasOneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    """One-hot encoding that pools rare values into one infrequent slot per column.

    A value is frequent when it occurs at least ``minFrequency`` times. If the
    frequent values plus the infrequent slot would exceed ``maxCategories``
    slots, only the ``maxCategories - 1`` most frequent stay frequent. Null is
    the value ``'null'``. No level is dropped.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, minFrequency: int = 20, maxCategories: int = 100):
        super().__init__()
        self._setDefault(minFrequency=20, maxCategories=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "InfrequentOneHotModel":
        cols = self.getInputCols()
        min_freq = self.getOrDefault(self.minFrequency)
        cap = self.getOrDefault(self.maxCategories)
        text = dataset.select(*[_null_as_text(c).alias(c) for c in cols])
        counts = value_counts(text, cols, keep_null=False)
        order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
        per_column = counts.groupBy("column_name").agg(
            F.count_if(F.col("count") >= min_freq).alias("n_frequent"), F.count(F.lit(1)).alias("n_values"))
        top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= cap)
        ranked = top.join(per_column, "column_name").select(
            "column_name", "value", "rank", (F.col("count") >= min_freq).alias("frequent"), "n_frequent", "n_values")
        # Only the first cap ranks can ever be frequent: a bounded result.
        small = ranked.where(F.col("rank") <= cap).collect()
        info: dict[str, list] = {c: [[], False] for c in cols}
        for r in small:
            n_freq, has_infreq = r["n_frequent"], r["n_values"] > r["n_frequent"]
            limit = n_freq if n_freq + (1 if has_infreq else 0) <= cap else cap - 1
            if r["frequent"] and r["rank"] <= limit:
                info[r["column_name"]][0].append(r["value"])
            if has_infreq or n_freq > limit:
                info[r["column_name"]][1] = True
        for c in cols:
            info[c][0] = sorted(info[c][0])
        model = InfrequentOneHotModel(inputCols=cols, frequentValues=json.dumps(info, sort_keys=True))
        return self._copyValues(model)


class InfrequentOneHotModel(Model, HasInputCols, _HasOneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    """Slot layout per column: frequent values in ascending text order, then the infrequent slot if any."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, frequentValues: str = "{}",
                 minFrequency: int = 20, maxCategories: int = 100):
        super().__init__()
        self._setDefault(minFrequency=20, maxCategories=100, frequentValues="{}")
        self._set(**self._input_kwargs)

    def layout(self) -> dict[str, tuple[list[str], bool]]:
        return {c: (v[0], v[1]) for c, v in json.loads(self.getOrDefault(self.frequentValues)).items()}

    def slot_names(self, prefix: str = "") -> list[str]:
        names = []
        for c in self.getInputCols():
            values, infrequent = self.layout()[c]
            names += [f"{prefix}{c}_{v}" for v in values]
            if infrequent:
                names.append(f"{prefix}{c}_infrequent")
        return names

    def active_slot(self, c: str) -> Column:
        """Name of the column's active slot (null when an unseen value has no infrequent slot)."""
        values, infrequent = self.layout()[c]
        v = _null_as_text(c)
        fallback = F.lit(f"{c}_infrequent") if infrequent else F.lit(None).cast("string")
        return F.when(v.isin(values), F.concat(F.lit(f"{c}_"), v)).otherwise(fallback)

    def indicator_columns(self, prefix: str = "") -> list[Column]:
        """One 0/1 double column per slot, in slot order."""
        out = []
        for c in self.getInputCols():
            values, infrequent = self.layout()[c]
            v = _null_as_text(c)
            out += [F.when(v == F.lit(val), 1.0).otherwise(0.0).alias(f"{prefix}{c}_{val}") for val in values]
            if infrequent:
                out.append(F.when(v.isin(values), 0.0).otherwise(1.0).alias(f"{prefix}{c}_infrequent"))
        return out

    def indicator_arrays(self) -> list[Column]:
        """One array of 0/1 doubles per input column; joined, they hold the slots in slot order."""
        out = []
        for c in self.getInputCols():
            values, infrequent = self.layout()[c]
            place = F.array_position(F.array(*[F.lit(v) for v in values]).cast("array<string>"), _null_as_text(c))
            if infrequent:
                place = F.when(place == 0, F.lit(len(values) + 1)).otherwise(place)
            out.append(one_hot(place, len(values) + infrequent))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", *self.indicator_columns())


# --- Target encoding ------------------------------------------------------------


def _long_labels(df: DataFrame, columns: Sequence[str], label: str, extra: Sequence[str]) -> DataFrame:
    text = df.select(*extra, F.col(label).cast("double").alias("__y"), *[as_text(c).alias(c) for c in columns])
    return text.unpivot([*extra, "__y"], list(columns), "column_name", "value")


def _shrunk(n: Column, s: Column, big_m: Column, big_v: Column) -> Column:
    """``w*m + (1-w)*M`` with ``w = nV / (nV + v)``; ``M`` when ``nV + v = 0`` or ``n = 0``.

    Labels are 0/1, so the population variance of a group is ``m(1-m)``.
    """
    m = F.try_divide(s.cast("double"), n)
    v = m * (F.lit(1.0) - m)
    den = n * big_v + v
    w = n * big_v / den
    return F.when((n > 0) & (den > 0), w * m + (F.lit(1.0) - w) * big_m).otherwise(big_m)


def target_encoding_map(train: DataFrame, columns: Sequence[str], label: str = "click") -> DataFrame:
    """``(column_name, value, n, mean, variance, encoding)`` fitted on ``train``.

    One extra row per column with a null value holds the fallback global
    mean for unseen values (n = 0, mean and variance null). The global mean
    is a scalar subquery.
    """
    long = _long_labels(train, columns, label, [])
    stats = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("s"))
    big_m = train.agg(F.avg(F.col(label).cast("double"))).scalar()
    big_v = big_m * (F.lit(1.0) - big_m)
    mean = F.col("s") / F.col("n")
    rows = stats.select(
        "column_name", "value", F.col("n").cast("long"),
        mean.alias("mean"),
        (mean * (F.lit(1.0) - mean)).alias("variance"),
        _shrunk(F.col("n"), F.col("s"), big_m, big_v).alias("encoding"),
    )
    fallback = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("variance"),
        big_m.alias("encoding"),
    )
    return rows.unionByName(fallback)


def _look_up(rows: DataFrame, columns: Sequence[str], encodings: DataFrame, choose: Callable[[Column], Column],
             prefix: str) -> DataFrame:
    """``rows`` with ``<prefix><column>``: what ``choose`` takes from the encodings of the column's value.

    Rows stay where they are as long as the encodings are few. Beyond ``BROADCAST_VALUES`` both sides are shuffled
    by value, and frequent values are left to Spark's splitting of skewed joins.
    """
    few = encodings.count() <= BROADCAST_VALUES
    numbers = [c for c in encodings.columns if c not in ("column_name", "value")]
    for c in columns:
        own = encodings.where(F.col("column_name") == c).select(
            F.col("value").alias("__value"), F.struct(*numbers).alias("__found"))
        rows = rows.join(F.broadcast(own) if few else own, as_text(c).eqNullSafe(F.col("__value")), "left").withColumn(
            prefix + c, choose(F.col("__found"))).drop("__value", "__found")
    return rows


def apply_target_encoding(df: DataFrame, columns: Sequence[str], fitted: DataFrame, prefix: str = "encoded_") -> DataFrame:
    """``df`` with ``<prefix><column>`` by a map from :func:`target_encoding_map`; unseen values get the global mean."""
    overall = fitted.where("n = 0").select("encoding").first()[0]
    seen = fitted.where("n > 0").select("column_name", "value", "encoding")
    return _look_up(df, columns, seen, lambda found: F.coalesce(found["encoding"], F.lit(overall).cast("double")), prefix)


def cross_fitted_target_encoding(
    df: DataFrame,
    columns: Sequence[str],
    is_train: Column,
    fold: Column,
    label: str = "click",
    prefix: str = "encoded_",
) -> DataFrame:
    """``df`` with ``<prefix><column>``: the shrunk click rate of each column's value.

    A training row's encoding uses the training rows outside its fold; any
    other row's uses all training rows. Null is a value of its own. Sums per
    (column, value, fold) are made once and stored; everything else follows
    from them, so no row is ever compared with another.
    """
    tagged = df.withColumns({"__train": is_train, "__fold": fold.cast("int")})
    shared_dir(df.sparkSession)  # registers the checkpoint folder
    sums = _long_labels(tagged.where("__train"), columns, label, ["__fold"]).groupBy("column_name", "value", "__fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__y").alias("s")).checkpoint()
    # One row per fold; every training row has one value in the first column.
    folds = {r["__fold"]: (r["n"], r["s"]) for r in sums.where(F.col("column_name") == columns[0]).groupBy("__fold").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")).collect()}

    def mean_outside(left_out: int | None) -> Column:
        kept = [v for k, v in folds.items() if k != left_out]
        n = sum(v[0] for v in kept)
        return F.lit(sum(v[1] for v in kept) / n if n else None).cast("double")

    def encoding(left_out: int | None) -> Column:
        used = F.lit(True) if left_out is None else F.col("__fold") != left_out
        mean = mean_outside(left_out)
        return _shrunk(F.sum(F.when(used, F.col("n")).otherwise(0)), F.sum(F.when(used, F.col("s")).otherwise(0.0)),
                       mean, mean * (F.lit(1.0) - mean))

    encodings = sums.groupBy("column_name", "value").agg(
        encoding(None).alias("all"), *[encoding(f).alias(f"without_{f}") for f in folds])

    def choose(found: Column) -> Column:
        own = F.when(~F.col("__train"), found["all"])
        for f in folds:
            own = own.when(F.col("__fold") == f, found[f"without_{f}"])
        return F.coalesce(own, mean_outside(None))

    return _look_up(tagged, columns, encodings, choose, prefix).drop("__train", "__fold")


# --- Scaling --------------------------------------------------------------------


def sample_stds(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Sample standard deviation (n-1) of each column's non-null values: one aggregate row."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def scale_by_std(df: DataFrame, columns: Sequence[str], stds: dict[str, float]) -> DataFrame:
    """``x / s`` per column without centring; 0 where ``s`` is 0 or undefined; null stays null."""
    out = {}
    for c in columns:
        s = stds.get(c)
        x = F.col(c).cast("double")
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
            x / F.lit(s) if s not in (None, 0.0) and s == s else F.lit(0.0))
    return df.withColumns(out)
