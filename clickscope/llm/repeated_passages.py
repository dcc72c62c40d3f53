"""Remove passages that an earlier document already has.

A passage repeats where 13 words in a row stand in two documents. The search goes from cheap to exact:

1. Every window of 13 words names the smallest hash of the 7-word runs in it. Equal windows name the same run, so
   only windows whose run stands in several documents can repeat. Whole copies are settled right away.
2. Those windows are confirmed by a digest of all their words: blocks of documents send each of theirs once, and
   windows that only one document has are dropped.
3. Each block compiles the confirmed windows that stand in it into an Aho-Corasick automaton and streams its documents
   through it, whole, to locate every occurrence. Those behind the first document that has the window are removed.

A block holds about ``BLOCK_BYTES`` of text, which also bounds its automaton, however often a passage occurs.
"""

from __future__ import annotations

from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import stored, with_keys
from clickscope.llm.hashing import shared_keys, window_hashes, word_hashes
from clickscope.sources.tables import read_table

WINDOW = 13
RUN = 7
BLOCK_BYTES = 2 << 20
_OTHER = np.uint64(0xA0761D6478BD642F)


def named_runs(words: np.ndarray) -> np.ndarray:
    """The hash of the run that each window names."""
    runs = window_hashes(words, RUN)
    width = WINDOW - RUN + 1
    if len(runs) < width:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(runs, width).min(1)


def in_order(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs in the order of the text, and the place there of each window's run."""
    distinct, first, place = np.unique(runs, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[place]


def _described(text: bytes) -> tuple[np.ndarray, list[int]]:
    words = word_hashes(text)
    name = np.frombuffer(blake2b(words.tobytes(), digest_size=16).digest(), np.int64)
    return in_order(named_runs(words))[0], [len(words), *name.tolist()]


def open_windows(text: bytes, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and two-part digests of the windows that name one of the ``shared`` runs."""
    words = word_hashes(text)
    distinct, rank = in_order(named_runs(words))
    change = np.zeros(len(distinct) + 1, np.int64)
    change[shared[::2]] += 1
    change[shared[1::2]] -= 1
    places = np.flatnonzero(np.cumsum(change)[rank] > 0)
    return places, window_hashes(words, WINDOW)[places], window_hashes(words ^ _OTHER, WINDOW)[places]


WINDOWS = "window long, check int, block long, doc long, place int, last long"


def _block_windows(texts: pa.Table, candidates: pa.Table) -> pa.Table:
    """Each open window of a block once, with its first and last document there and its place in the first."""
    shared = dict(zip(candidates["key"].to_pylist(), candidates["shared"].combine_chunks()))
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for key, text in zip(texts["key"].to_pylist(), texts["text"].cast(pa.large_binary())):
        if key in shared:
            places, *digest = open_windows(text.as_py(), shared[key].values.to_numpy())
            parts.append((np.full(len(places), key), places, *digest))
    doc, place, window, check = map(np.concatenate, zip(*parts))
    order = np.lexsort((doc, window))
    window = window[order]
    new = np.ones(len(window), bool)
    new[1:] = window[1:] != window[:-1]
    first, last = order[new], order[np.append(new[1:], True)] if len(order) else order
    return pa.table({
        "window": window[new].view(np.int64), "check": (check[first] >> np.uint64(33)).astype(np.int32),
        "block": np.full(len(first), texts["block"][0].as_py() if len(texts) else 0), "doc": doc[first],
        "place": place[first].astype(np.int32), "last": doc[last]})


def _clean_block(texts: pa.Table, repeats: pa.Table) -> pa.Table:
    """The documents of a block without what earlier documents have.

    ``repeats`` names one place in the block for each confirmed window, and the first document of all that has it. A
    row without a place says that the whole document is a copy.
    """
    numbers: dict[bytes, int] = {}
    keys = texts["key"].to_pylist()
    words = [(t.as_py() or b"").split() for t in texts["text"].cast(pa.large_binary())]
    streams = {key: tuple([numbers.setdefault(w, len(numbers)) for w in found]) for key, found in zip(keys, words)}
    copies = set()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for doc, place, first in zip(*[repeats[c].to_pylist() for c in ("doc", "place", "first")]):
        if place is None:
            copies.add(doc)
        else:
            automaton.add_word(streams[doc][place:place + WINDOW], first)
    if len(automaton):
        automaton.make_automaton()
    kept = []
    for key, found in zip(keys, words):
        if key in copies:
            kept.append([])
            continue
        left, end = [], 0
        for last, first in automaton.iter(streams[key]) if len(automaton) else ():
            if first < key:
                left += found[end:max(end, last + 1 - WINDOW)]
                end = last + 1
        kept.append(left + found[end:])
    return pa.table({
        "doc_id": texts["doc_id"], "n_words": pa.array([len(w) for w in words], pa.int64()),
        "n_removed": pa.array([len(w) - len(k) for w, k in zip(words, kept)], pa.int64()),
        "kept": pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``, the words left, joined by blanks.

    Every word inside a window of 13 words that also stands in a document with a smaller ``doc_id`` is removed.
    Windows are judged on the given texts, not on what is left of them. Null and empty texts have no words, and
    texts under 13 words lose none. Rows whose ``doc_id`` is null or repeats come behind all others, in an order that
    their id and text set; rows equal in both count as one document and keep or lose the same words. Other columns are
    ignored.
    """
    keyed = with_keys(docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")))
    blocks = (keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    texts = keyed.withColumnRenamed("key_", "key").select("doc_id", "key", "text", block)

    found = stored(shared_keys(texts.select(F.col("key").alias("doc_id"), "text"), _described,
                               ["n_words", "name_a", "name_b"], count_only=False), "named_runs")
    long_enough = found.where(F.col("n_words") >= WINDOW).withColumnRenamed("doc_id", "key")
    name = ["name_a", "name_b"]
    originals = long_enough.groupBy(*name).agg(F.min("key").alias("original"))
    settled = stored(long_enough.join(originals, name).select(
        "key", block, "shared", (F.col("key") > F.col("original")).alias("is_copy")), "passage_copies")

    candidates = settled.where(~F.col("is_copy") & (F.size("shared") > 0)).select("key", "block", "shared")
    windows = texts.groupBy("block").cogroup(candidates.groupBy("block")).applyInArrow(_block_windows, WINDOWS)
    everywhere = Window.partitionBy("window", "check")
    confirmed = windows.withColumn("first", F.min("doc").over(everywhere)).where("first < last").select(
        "block", "doc", "place", "first")
    copies = settled.where("is_copy").select(
        "block", F.col("key").alias("doc"), F.lit(None).cast("int").alias("place"), F.lit(None).cast("long").alias("first"))
    repeats = stored(confirmed.union(copies.distinct()), "repeated_windows")
    return texts.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        _clean_block, "doc_id long, n_words long, n_removed long, kept string")


def clean_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what is left."""
    return remove_repeats(read_table(spark, table_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
