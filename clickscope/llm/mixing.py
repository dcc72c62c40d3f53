"""Mix sources to target weights along a curriculum that changes during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import attach, running_total, stored, unit_hash, with_keys, word_array
from clickscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
# How much a source's weight falls from start to end of training, by the same turn as WEIGHTS: the heavily
# weighted sources lead at first, the lightly weighted ones come to the fore later.
DRIFTS = (0.5, 0.0, -0.5)
SHARE = 1.5
MOST_PASSES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, drifts: tuple[float, ...] = DRIFTS,
                   share: float = SHARE) -> DataFrame:
    """Per source: ``source, source_size, target, drift``.

    Sources share ``share`` times all words by weight. None may pass ``MOST_PASSES`` times its own words; what it
    can't use is shared again among the rest. The common level per unit of weight is the largest of the levels
    left after each source, taken in the order in which they fill up.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
        F.element_at(F.array(*map(F.lit, drifts)), turn).alias("drift"),
        (F.col("source_size") * MOST_PASSES).alias("most"),
    )
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(filled), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return by_source.withColumn("level", left / weight_left).select(
        "source", "source_size", "drift",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def training_position(reached: Column, drift: Column) -> Column:
    """The point of training, from 0 to 1, at which a source has given the fraction ``reached`` of its target.

    Its weight runs linearly from ``1 + drift`` to ``1 - drift``, so by point t it has given
    ``t + drift * (t - t^2)``; this is the inverse of that.
    """
    rise = drift + 1
    return reached * 2 / (rise + F.sqrt(F.greatest(rise * rise - drift * reached * 4, F.lit(0.0))))


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken, passes``.

    A source gives its documents in a hashed order until its target is met, starting over once if need be.
    ``passes`` lists each use of the document as ``(position, words)``, where position runs from 0 to 1 over the
    whole training; rows come sorted by the first of them, unused documents last. At most one document of a
    source is used in part. A null text has no words, a null source is a source of its own, repeated rows count
    as documents of their own, and other columns are ignored.
    """
    sizes = stored(docs.select(
        docs["doc_id"].alias("doc_id"), docs["source"].alias("source"),
        F.size(word_array(docs["text"])).cast("long").alias("size"),
        unit_hash(F.lit("mix"), docs["doc_id"]).alias("place"),
    ), "mix_sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "target_source")
    rows = running_total(sizes, "size", "place", ["doc_id", "size"], ["source"], "before")
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["target_source"])).drop("target_source")
    whole = F.floor("target")

    def use(earlier: Column) -> Column:
        begin = F.col("before") + earlier
        words = F.greatest(F.lit(0), F.least(F.col("size"), whole - begin))
        return F.struct(
            # A source without words has no target and no uses.
            training_position(F.try_divide(begin + words / 2, F.col("target")), F.col("drift")).alias("position"),
            words.alias("words"))

    uses = F.array(*[use(F.col("source_size") * n) for n in range(MOST_PASSES)])
    return rows.withColumn("passes", F.filter(uses, lambda u: u["words"] > 0)).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda a, u: a + u["words"]).alias("taken"), "passes",
    ).orderBy(F.get("passes", F.lit(0))["position"].asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame) -> DataFrame:
    """The documents, all columns, as a training run reads them: once per use and sorted by position.

    Texts stay whole. The document at which a source meets its target is used if at least half of it is within. A
    ``doc_id`` may be null or repeat, and documents without words are not used.
    """
    keyed = with_keys(docs)
    mixed = mix_sources(keyed.select(F.col("key_").alias("doc_id"), "text", "source"))
    whole = F.filter("passes", lambda u: u["words"] * 2 >= F.col("size"))
    # Rows equal in id, text and source share a key; each of them stands for itself.
    uses = stored(mixed.select(F.col("doc_id").alias("key_"), whole.alias("uses_")).where(F.size("uses_") > 0)
                  .dropDuplicates(["key_"]), "mix_uses")
    rows = attach(keyed, uses, "inner", F.size("uses_") * 2 + 1, "key_").withColumn("use_", F.explode("uses_"))
    return rows.orderBy("use_.position", "key_").select(*docs.columns)


def mix_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when in training it comes first."""
    return mix_sources(read_table(spark, table_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken",
        F.get("passes", F.lit(0))["position"].alias("first_position"),
        F.get("passes", F.lit(1))["position"].alias("second_position"))
