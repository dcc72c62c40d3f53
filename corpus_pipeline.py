"""From raw documents to sharded training data.

Each stage works on everything its predecessor kept; its result is stored before the next one starts, so a lost
executor never sends the pipeline back to the beginning. The result has the columns of the documents, with ``shard`` and
``slot``: reading a shard by slot gives its part of the training run.

Documents whose text is null or has no letter go in the first stage. A ``doc_id`` may be null or repeat; rows are then
told apart by their text as well, and rows equal in both count once. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm import decontamination, language, mixing, near_duplicates, sharding
from clickscope.llm.common import stored
from clickscope.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are clearly in one of the languages their labels name.

    A third of the documents teaches nothing and shows how well texts of each language usually fit.
    """
    model = language.fit_languages(docs.where(~language.held_out()))
    return language.keep_identified(docs, model, usual=language.usual_bits(docs.where(language.held_out()), model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts."""
    return decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, drops and orders documents as the sources' target weights ask."""
    return mixing.training_order(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every remaining document a shard and a slot in it; each shard is in training order."""
    return sharding.shard_in_order(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
