"""Draw documents that resemble a target text collection, by importance resampling on hashed n-grams.

Runs of one to three words fall into a fixed number of buckets. How much more frequent a bucket is in the target than
in the documents is its gain, and the gains of a document's runs add up to its weight. Adding Gumbel noise to the
weights and taking the highest scores draws documents without replacement in proportion to their weights.

The runs of a block of text are interned in an open-addressed table of NumPy arrays, so that each distinct run is
assigned its bucket once and every occurrence only looks up a slot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickscope.llm.common import stored
from clickscope.operators.ranking import cut_in_order, running_totals
from clickscope.sources.tables import read_table

LONGEST = 3
BUCKETS = 10_000
PERCENT = 5
MIN_WORDS = 20
SEED = 42
BLOCK_WORDS = 1 << 15
# Runs of fewer bytes are hashed all at once, others one by one.
LONG = 32
# The primes of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
# Bytes of words: digits, letters (A-Z lower-cased) and everything beyond ASCII; all others part words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                  for b in range(256)], np.uint8)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _short_hashes(lanes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The 64-bit xxHash of all runs of ``size`` bytes, fewer than ``LONG``, at once."""
    found = np.full(len(starts), _P5 + np.uint64(size))
    at = starts
    for _ in range(size // 8):
        found = _turned(found ^ _turned(lanes[at] * _P2, 31) * _P1, 27) * _P1 + _P4
        at = at + 8
    if size % 8 >= 4:
        found = _turned(found ^ (lanes[at] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at = at + 4
    for _ in range(size % 4):
        found = _turned(found ^ (lanes[at] & np.uint64(0xFF)) * _P5, 11) * _P1
        at = at + 1
    found = (found ^ found >> np.uint64(33)) * _P2
    found = (found ^ found >> np.uint64(29)) * _P3
    return found ^ found >> np.uint64(32)


# What the last byte of a CRC-32 turns into when another byte comes in.
_CRC = np.array([crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _short_crcs(lanes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The CRC-32 of all runs of ``size`` bytes at once."""
    found = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for k in range(size):
        if k % 8 == 0:
            bytes_ = lanes[starts + k]
        found = found >> np.uint32(8) ^ _CRC[(found ^ (bytes_ >> np.uint64(8 * (k % 8))).astype(np.uint32)) & np.uint32(255)]
    return ~found


def joined_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` with one blank behind each, where each begins and ends, and the text it is from."""
    raw = texts.cast(pa.large_binary())
    cuts = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(raw), 0).to_numpy(zero_copy_only=False))))
    codes = _FOLD[np.frombuffer(b"".join(t for t in raw.to_pylist() if t), np.uint8)]
    inside = codes != 0
    begins = inside & ~np.concatenate(([False], inside[:-1]))
    heads = cuts[:-1][cuts[:-1] < cuts[1:]]
    begins[heads] = inside[heads]
    word = np.cumsum(begins)[inside]
    count = int(begins.sum())
    joined = np.full(len(word) + count, 32, np.uint8)
    joined[np.arange(len(word)) + word - 1] = codes[inside]
    sizes = np.bincount(word, minlength=count + 1)[1:]
    ends = np.cumsum(sizes + 1) - 1
    return joined.tobytes(), ends - sizes, ends, np.searchsorted(cuts, np.flatnonzero(begins), "right") - 1


class RunTable:
    """The distinct runs of one to ``LONGEST`` words of a block, in open addressing with linear probing.

    A slot is found by the run's 64-bit hash and confirmed by comparing bytes, so runs never share a slot by chance.
    Each slot has the bucket of its run and how often the run occurs.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        size = 1 << (2 * LONGEST * len(starts)).bit_length()
        self.data, self.buckets, self.mask = data, buckets, size - 1
        self.starts, self.ends = starts, ends
        # Eight bytes from any place of the block on.
        self.lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        self.key = np.zeros(size, np.uint64)
        self.first = np.full(size, -1, np.int32)
        self.bucket = np.zeros(size, np.int32)

    def _digests(self, starts: np.ndarray, sizes: np.ndarray, short: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
                 single: Callable[[bytes], int]) -> np.ndarray:
        """A digest of each run: ``short`` gives those of all short runs of one size, ``single`` that of a long run."""
        found = np.empty(len(starts), np.uint64)
        size = np.minimum(sizes, LONG).astype(np.int16)
        order = np.argsort(size, kind="stable")
        cuts = np.searchsorted(size[order], np.arange(1, LONG + 1))
        for size, (low, high) in enumerate(zip(cuts, cuts[1:]), 1):
            found[order[low:high]] = short(self.lanes, starts[order[low:high]], size)
        for k in order[cuts[-1]:].tolist():
            found[k] = single(self.data[starts[k]:starts[k] + sizes[k]])
        return found

    def _same_bytes(self, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        same = np.ones(len(starts), bool)
        open_, at = np.arange(len(starts)), 0
        while len(open_):
            spare = (8 * (8 - np.minimum(sizes[open_] - at, 8))).astype(np.uint64)
            equal = (self.lanes[starts[open_] + at] ^ self.lanes[others[open_] + at]) << spare == 0
            same[open_[~equal]] = False
            at += 8
            open_ = open_[equal & (sizes[open_] > at)]
        return same

    def intern(self, word: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The slot of each run from ``word`` to ``last``; each distinct run is given its bucket once."""
        starts = self.starts[word]
        sizes = self.ends[last] - starts
        keys = self._digests(starts, sizes, _short_hashes, xxh64_intdigest)
        slots = (keys & np.uint64(self.mask)).astype(np.int64)
        new = []
        open_ = np.arange(len(keys))
        while len(open_):
            at = slots[open_]
            free = self.first[at] < 0
            # Of several runs that want a free slot the last one gets it.
            self.first[at[free]] = open_[free]
            owner = self.first[at]
            won = open_[free & (owner == open_)]
            self.key[slots[won]] = keys[won]
            new.append(won)
            same = (self.key[at] == keys[open_]) & (sizes[owner] == sizes[open_])
            like = np.flatnonzero(same & (owner != open_))
            same[like] = self._same_bytes(starts[open_[like]], starts[owner[like]], sizes[open_[like]])
            open_ = open_[~same]
            slots[open_] = (slots[open_] + 1) & self.mask
        distinct = np.concatenate(new)
        self.bucket[slots[distinct]] = self._digests(starts[distinct], sizes[distinct], _short_crcs, crc32) % np.uint64(self.buckets)
        self.count = np.bincount(slots, minlength=self.mask + 1)
        return slots


def interned(texts: pa.Array, buckets: int) -> Iterator[tuple[RunTable, np.ndarray, np.ndarray]]:
    """Block by block a table of runs, and for each occurrence its slot and its text."""
    data, starts, ends, owner = joined_words(texts)
    for low in range(0, len(starts), BLOCK_WORDS):
        high = min(low + BLOCK_WORDS, len(starts))
        # Runs begin in the block and may end behind it.
        stop = min(high + LONGEST - 1, len(starts))
        word = np.concatenate([np.arange(low, min(high, len(starts) - more)) for more in range(LONGEST)])
        last = np.concatenate([np.arange(low + more, min(high + more, len(starts))) for more in range(LONGEST)])
        inside = owner[word] == owner[last]
        word, last = word[inside], last[inside]
        offset = int(starts[low])
        table = RunTable(data[offset:int(ends[stop - 1])], starts[low:stop] - offset, ends[low:stop] - offset, buckets)
        yield table, table.intern(word - low, last - low), owner[word]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket: one row per task and bucket is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _, _ in interned(batch.column("text"), buckets):
                np.add.at(total, table.bucket, table.count)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in summed.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents."""
    all_documents, all_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([
        math.floor(1000 * math.log(float(t + 1) * (all_documents + buckets) / (float(s + 1) * (all_target + buckets))))
        for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight``.

    ``weight`` is how much more likely the document's runs of one to three words are in ``target`` (column ``text``),
    in thousandths of a natural logarithm. Counts cover all rows of both tables. Null and empty texts have no runs and
    weight 0; repeated rows count like others, and other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            features, weight = np.zeros(size, np.int64), np.zeros(size, np.int64)
            for table, slots, text in interned(batch.column("text"), buckets):
                features += np.bincount(text, minlength=size)
                np.add.at(weight, text, gains[table.bucket][slots])
            # n words have 3n - 3 runs of up to three words, and one word has one.
            words = np.where(features > 1, features // 3 + 1, features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Adds ``score`` and ``rank`` to the rows of ``importance_weights``.

    Of the documents with at least ``min_words`` words, ``percent`` percent (rounded down) with the highest scores are
    drawn and ranked from 1; ties go to the smaller ``doc_id``. ``rank`` is null for all others. The noise in a score
    comes from a hash of ``seed`` and ``doc_id``, so every run draws alike; a null ``doc_id`` hashes like an empty one.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = stored(weighted.withColumn("score", F.col("weight") + F.floor(F.log(-F.log(unit)) * -1000)), "importance")
    order = [F.col("score").desc(), F.col("doc_id")]
    able = scored.where(F.col("n_words") >= min_words)
    quota = able.count() * percent // 100
    ranked = running_totals(cut_in_order(able, order, "importance_order", "part"), [], "part", order, {"rank": F.lit(1)})
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank"))).select(*scored.columns, "rank")
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def resample_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The importance of every document for the benchmark's kind of text, and the 5% drawn by it."""
    weighted = importance_weights(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    return draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")
