"""Exact similarity join of documents on their word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least 0.8. Such
sets share nearly all of their members, which narrows the search in two steps without losing a link:

1. Documents that share less than 80% of their shingles with any others can't be linked and drop out.
2. The shingles of the rest are ordered from rare to frequent. Linked sets must agree somewhere near the front.
   Rare shingles of that front are indexed singly. Where it reaches frequent ones, it is extended and only
   combinations of two neighbouring frequent shingles are indexed.

Documents that meet in the index are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import attach, stored, with_keys
from clickscope.llm.graph import components
from clickscope.llm.hashing import mixed, shared_keys, window_hashes, word_hashes
from clickscope.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT = 20
# The first turn finds nearly all groups; each further one costs more than the comparisons it saves.
LEADER_TURNS = 1
SKETCH_WORDS = 16
NO_ID = (1 << 63) - 1


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text, fold_case=True)
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def _described(text: bytes) -> tuple[np.ndarray, list[int]]:
    found = shingles(text)
    name = blake2b(found.tobytes(), digest_size=16).digest()
    return found, [len(found), *np.frombuffer(name, np.int64).tolist()]


def signatures(size: int, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index entries of a set of ``size`` shingles, of which ``keys`` occur in ``counts`` sets, two or more each.

    A linked set lacks at most ``missing`` of this one's shingles, and the two differ in at most ``apart``. So
    among the first ``missing + 1`` shingles at least one is common. If those reach into the frequent ones and no
    rare one is common, each of the ``rare`` ones is already a difference. A missing shingle breaks two
    neighbouring pairs and an extra one breaks one, so of ``missing + apart - 2 * rare + 1`` pairs one survives.
    """
    order = np.lexsort((keys, counts))
    keys, counts = keys[order], counts[order]
    missing = size - -(-PERCENT * size // 100)
    apart = size * (100 - PERCENT) // PERCENT
    unique = size - len(keys)
    few = int(np.searchsorted(counts, FREQUENT, "right"))
    rare = unique + few
    if rare > missing:
        return keys[:max(0, missing + 1 - unique)]
    front = keys[few:few + missing + apart - 2 * rare + 2]
    return np.concatenate((keys[:few], mixed(front[:-1] * np.uint64(3) + mixed(front[1:]))))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or b"") for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "size", "keys"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(
        make, "doc_id long, size long, keys array<long>")


def _index(sets: DataFrame) -> DataFrame:
    """``signature, doc_id, central, sketch`` for all entries that at least two sets have.

    ``central`` is the mean number of sets that have a shingle of this one. In a group of edited copies it is
    highest for the original, which is closer to each copy than the copies are to each other.
    """
    members = sets.select("doc_id", "size", F.explode("keys").alias("key"))
    counts = members.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    known = members.join(counts, "key").groupBy("doc_id", "size").agg(
        F.collect_list(F.struct("sets", "key")).alias("keys"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, central, alone, odd = [], [], [], []
            for size, keys in zip(batch.column("size").to_pylist(), batch.column("keys")):
                found.append(signatures(size, keys.values.field("sets").to_numpy(),
                                        keys.values.field("key").to_numpy().view(np.uint64)).view(np.int64))
                central.append(keys.values.field("sets").to_numpy().sum() / size)
                alone.append(size - len(keys.values))
                odd.append(parities(keys.values.field("key").to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("size"), pa.array(central), pa.array(alone, pa.int64()),
                pa.array(odd, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "size", "central", "alone", "odd", "signatures"])

    chosen = known.mapInArrow(
        choose, "doc_id long, size long, central double, alone long, odd array<long>, signatures array<long>")
    entries = chosen.select(F.explode(F.array_distinct("signatures")).alias("signature"), "doc_id", "central",
                            F.struct("size", "alone", "odd").alias("sketch"))
    entries = stored(entries, "shingle_entries")
    # Entries with the same sets say the same; one of them is enough.
    same = [F.sum(F.xxhash64(F.lit(k), "doc_id").cast("decimal(38,0)")).alias(f"sum{k}") for k in range(2)]
    useful = entries.groupBy("signature").agg(F.count("*").alias("sets"), *same).where("sets > 1").groupBy(
        "sets", "sum0", "sum1").agg(F.min("signature").alias("signature")).select("signature")
    return stored(entries.join(useful, "signature"), "shingle_index")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar enough, by comparing them in full."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("keys").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("keys").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def parities(keys: np.ndarray) -> np.ndarray:
    """For each of 1,024 classes of shingles whether a set has an odd number of them, as 16 numbers."""
    odd = np.bincount((keys & np.uint64(SKETCH_WORDS * 64 - 1)).astype(np.int64), minlength=SKETCH_WORDS * 64) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _may_link(one: str, other: str) -> Column:
    """Whether two sketches leave room for a link.

    Each class whose parities differ, and each shingle that no other set has, is a difference between the sets, so
    there are at least as many as counted here. A link allows only a share of both sizes.
    """
    apart = F.col(f"{one}.alone") + F.col(f"{other}.alone")
    for k in range(SKETCH_WORDS):
        apart = apart + F.bit_count(F.get(f"{one}.odd", F.lit(k)).bitwiseXOR(F.get(f"{other}.odd", F.lit(k))))
    return apart * (100 + PERCENT) <= (F.col(f"{one}.size") + F.col(f"{other}.size")) * (100 - PERCENT)


def link_sets(sets: DataFrame) -> DataFrame:
    """``node, component`` of all sets (``doc_id, size, keys``, no two equal) that are linked with another.

    In each turn every set is compared with one leader of the index entries it has. That connects most
    groups, however large, with one comparison per set. Only sets that meet in an entry, are still apart and have
    sketches close enough for a link are then compared with each other.
    """
    index = _index(sets)
    links = groups = None

    def grouped() -> DataFrame:
        if groups is None:
            return index.withColumn("component", F.col("doc_id"))
        return index.join(groups, index["doc_id"] == groups["node"], "left").select(
            *index.columns, F.coalesce("component", "doc_id").alias("component"))

    for turn in range(LEADER_TURNS):
        rank = F.col("central") if turn == 0 else F.xxhash64(F.lit(turn), "doc_id").cast("double")
        placed = stored(grouped().withColumn("rank", F.struct(rank.alias("by"), "doc_id")), "near_placed")
        leaders = placed.groupBy("signature").agg(
            F.max_by(F.struct("doc_id", "sketch", "component", "rank"), "rank").alias("leader"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        met = placed.join(leaders, "signature").where(
            (F.col("component") != F.col("leader.component")) & _may_link("sketch", "leader.sketch"))
        pairs = met.groupBy("doc_id").agg(
            F.max_by("leader.doc_id", "leader.rank").alias("leader")).select(
            F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()
        found = _linked(pairs, sets)
        links = stored(found if links is None else links.union(found), "near_links")
        groups = components(links)
    placed = grouped()
    apart = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("signature")
    open_ = stored(placed.join(apart, "signature"), "near_open")
    other = open_.select("signature", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "sketch", "component")])
    rest = open_.join(other, "signature").where(
        (F.col("component") < F.col("other_component")) & _may_link("sketch", "other_sketch")).select(
        F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b")).distinct()
    more = stored(_linked(rest, sets), "near_links")
    return components(links.union(more)) if more.head(1) else groups


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` reachable by links.

    Null and empty texts have no shingles and are linked with nothing. Documents with equal sets form one class
    and are represented by the smallest of them, so large groups of copies are compared once. Whole texts count;
    other columns are ignored. Rows that share a ``doc_id`` count as one document with several texts, and those without
    one as a document behind all others.
    """
    docs = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"), docs["text"].alias("text"))
    found = stored(shared_keys(docs, _described, ["n_shingles", "name_a", "name_b"], count_only=True), "shingle_counts")
    name = ["name_a", "name_b"]
    classes = found.where("n_shingles > 0").groupBy(*name).agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("shared").alias("shared"))
    classes = stored(classes, "shingle_classes")
    able = classes.where(F.col("shared") * 100 >= F.col("n_shingles") * PERCENT).select("doc_id")
    sets = stored(_shingle_sets(attach(docs.select("doc_id", "text"), able, "left_semi")), "shingle_sets")
    groups = link_sets(sets)
    placed = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        *[F.col(n).alias(f"of_{n}") for n in name], F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(placed, (found["name_a"] == placed["of_name_a"]) & (found["name_b"] == placed["of_name_b"]), "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(NO_ID)).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns, that are the first of their group of near duplicates.

    The first is the one with the smallest ``doc_id``. Rows whose ``doc_id`` is null or repeats come behind all others,
    each judged by its own text, and of rows equal in both one stays.
    """
    keyed = with_keys(docs)
    groups = near_duplicates(keyed.select(F.col("key_").alias("doc_id"), "text"))
    dropped = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("key_")).distinct(), "near_duplicates")
    kept = attach(keyed, dropped, "left_anti", on="key_")
    # Only hashed keys can occur twice.
    hashed = F.col("key_") >= 1 << 61
    return kept.where(~hashed).union(kept.where(hashed).dropDuplicates(["key_"])).select(*docs.columns)


def group_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
