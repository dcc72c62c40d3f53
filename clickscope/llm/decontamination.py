"""Find and remove benchmark passages with a full-text index of each shard of training documents.

A shard's words are numbered by the benchmark's vocabulary and indexed as an FM-index: the words that precede
each sorted suffix, in a wavelet matrix that counts any word before any row. All test phrases are then searched
backwards at once, occurrences are located from suffix positions kept at regular distances, and overlapping ones
are merged into the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import attach, stored, with_keys
from clickscope.sources.tables import read_table

PHRASE_WORDS = 10
SHARD_WORDS = 250_000
SAMPLE_EVERY = 8
BENCHMARK_BLOCK_BYTES = 16 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes of words: digits, letters (A-Z lower-cased) and everything beyond ASCII; all others are blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

SCHEMA = "doc_id long, n_words long, items array<string>, starts array<long>, ends array<long>"


def fold_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Phrases:
    """The distinct phrases of benchmark items as rows of word numbers, and the items each belongs to."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in fold_words(text)]
            for k in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
                found.setdefault(tuple(words[k:k + PHRASE_WORDS]), set()).add(item)
        self.items = [sorted(x) for x in found.values()]
        self.sizes = np.array([len(p) for p in found], np.int64)
        self.words = np.zeros((len(found), PHRASE_WORDS), np.int64)
        for row, phrase in enumerate(found):
            self.words[row, :len(phrase)] = phrase


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Each 0 ends a suffix and is smaller the earlier it stands.

    Suffixes are first sorted by one word, then ties alone by twice as many words each time.
    """
    n = len(text)
    gaps = text == 0
    first = np.where(gaps, 0, text)
    order = np.argsort(first, kind="stable")
    ordered = first[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    zeros = np.flatnonzero(gaps)
    rank[zeros] = np.arange(len(zeros))
    rank[n] = -1
    tied = np.concatenate((ordered[1:] == ordered[:-1], [False]))
    tied[1:] |= tied[:-1].copy()
    slots = np.flatnonzero(tied & (ordered > 0))
    width = 1
    while len(slots):
        rows = order[slots]
        group, after = rank[rows], rank[np.minimum(rows + width, n)]
        by = np.argsort(group * (n + 1) + after + 1, kind="stable")
        rows, group, after = rows[by], group[by], after[by]
        order[slots] = rows
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])))
        heads = np.flatnonzero(new)
        rank[rows] = np.repeat(slots[heads], np.diff(np.append(heads, len(rows))))
        single = new & np.append(new[1:], True)
        slots = slots[~single]
        width *= 2
    return order


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FmIndex:
    """Full-text index of one shard: search phrases backwards, then locate their occurrences."""

    def __init__(self, text: np.ndarray):
        suffixes = suffix_array(text)
        before = text[suffixes - 1]
        self.width = int(text.max()).bit_length() or 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=2**self.width))))
        self.levels = []
        for level in reversed(range(self.width)):
            ones = (before >> level & 1).astype(bool)
            self.levels.append(Bits(ones))
            before = np.concatenate((before[~ones], before[ones]))
        self.size = len(text)
        # A word behind a gap is always kept, so no walk has to cross a gap.
        kept = (suffixes % SAMPLE_EVERY == 0) | (text[suffixes - 1] == 0)
        self.kept, self.positions = Bits(kept), suffixes[kept]

    def count_before(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many of the rows above ``row`` are preceded by ``word``, plus where that word's count starts."""
        for level, bits in zip(reversed(range(self.width)), self.levels):
            ones = bits.ones(row)
            row = np.where(word >> level & 1, bits.zeros + ones, row - ones)
        return row

    def _base(self, word: np.ndarray) -> np.ndarray:
        return self.count_before(word, np.zeros(len(word), np.int64))

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        known = phrases.max(axis=1, initial=0) < 2**self.width
        high[~known] = 0
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((sizes >= step) & (low < high))
            word = phrases[live, sizes[live] - step]
            base = self.first[word] - self._base(word)
            low[live] = base + self.count_before(word, low[live])
            high[live] = base + self.count_before(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The text position of each row, by walking back to the nearest kept one."""
        row, steps, found = row.copy(), np.zeros(len(row), np.int64), np.full(len(row), -1)
        open_ = np.arange(len(row))
        while len(open_):
            kept = self.kept.get(row[open_])
            done = open_[kept]
            found[done] = self.positions[self.kept.ones(row[done])] + steps[done]
            open_ = open_[~kept]
            at, word = row[open_], np.zeros(len(open_), np.int64)
            for bits in self.levels:
                one, ones = bits.get(at), bits.ones(at)
                word = word * 2 + one
                at = np.where(one, bits.zeros + ones, at - ones)
            row[open_] = self.first[word] + at - self._base(word)
            steps[open_] += 1
        return found


def search_shard(texts: list[np.ndarray], phrases: Phrases) -> list[tuple[set[str], list[int], list[int]]]:
    """Per text of word numbers (0: not in any phrase) the items found and the merged spans of hit words."""
    empty: tuple[set[str], list[int], list[int]] = (set(), [], [])
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    joined = np.zeros(int(ends[-1]) + 1, np.int64)
    for text, end in zip(texts, ends):
        joined[end - len(text):end] = text
    # One 0 stands for any stretch of words that no phrase has; the text starts and ends with one.
    places = np.flatnonzero((joined > 0) | (np.concatenate(([1], joined[:-1])) > 0))
    index = FmIndex(joined[places])
    low, high = index.search(phrases.words, phrases.sizes)
    counts = high - low
    hit = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[hit]
    at = places[index.locate(rows)]
    result = [empty] * len(texts)
    if not len(at):
        return result
    change = np.zeros(len(joined) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.sizes[hit], -1)
    covered = np.concatenate(([0], (np.cumsum(change) > 0).astype(np.int8), [0]))
    edges = np.diff(covered)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner, base = np.searchsorted(ends, starts, "right"), ends - sizes
    for text in np.unique(owner):
        mine = owner == text
        result[text] = (set(), (starts[mine] - base[text]).tolist(), (stops[mine] - base[text]).tolist())
    pairs = np.unique(np.stack((np.searchsorted(ends, at, "right"), hit)), axis=1)
    for text, phrase in pairs.T.tolist():
        result[text][0].update(phrases.items[phrase])
    return result


def _search_block(docs: DataFrame, phrases: Phrases) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.vocabulary.get
        ids: list[int] = []
        texts: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found = search_shard(texts, shared.value)
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([sorted(f[0]) for f in found], pa.list_(pa.string())),
                pa.array([f[1] for f in found], pa.list_(pa.int64())),
                pa.array([f[2] for f in found], pa.list_(pa.int64())),
            ], names=["doc_id", "n_words", "items", "starts", "ends"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                words = fold_words(text.as_py() or b"")
                ids.append(doc)
                texts.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield flush()
                    ids, texts, size = [], [], 0
        if ids:
            yield flush()

    return docs.mapInArrow(search, SCHEMA)


def _merge(starts: str, ends: str):
    """Spans of several searches as one sorted list without overlaps."""
    spans = F.array_sort(F.arrays_zip(F.flatten(starts).alias("s"), F.flatten(ends).alias("e")))
    none = F.array().cast("array<struct<s:bigint,e:bigint>>")
    return F.aggregate(spans, none, lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["e"] >= x["s"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["s"].alias("s"), F.greatest(F.element_at(done, -1)["e"], x["e"]).alias("e"))))
    ).otherwise(F.concat(done, F.array(x))))


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, items, starts, ends``.

    A phrase is ten consecutive words of an item, or all of a shorter item. ``items`` are the ids of the items
    with a phrase in the document, sorted as text; ``starts`` and ``ends`` are the merged spans of words inside
    any occurrence. Null and empty texts have no words and null items no phrases; repeated rows are searched
    like others and other columns are ignored. Phrases go to every task in blocks of about ``block_bytes`` of
    benchmark text, each searched in all documents, so a benchmark of any size fits.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    items = benchmark.select(benchmark["item_id"].cast("string").alias("item"),
                             F.encode(F.coalesce(benchmark["text"], F.lit("")), "UTF-8").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    searches = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        searches.append(_search_block(texts, Phrases([(str(r["item"]), bytes(r["text"])) for r in rows])))
    if blocks == 1:
        return searches[0]
    found = searches[0]
    for more in searches[1:]:
        found = found.unionAll(more)
    spans = found.groupBy("doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        _merge(F.collect_list("starts"), F.collect_list("ends")).alias("spans"))
    return spans.select("doc_id", "n_words", "items", F.col("spans.s").alias("starts"), F.col("spans.e").alias("ends"))


def cut_words(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` without the given spans of words; each leaves a blank."""
    words = [m.span() for m in WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return " ".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, with benchmark passages cut out of the texts.

    Documents without one stay as they are, and those of which no word is left are dropped. A column ``n_chars``
    is set to the new length where the text changes. Rows are told apart by ``doc_id`` and text, so a ``doc_id`` may be
    null or repeat.
    """
    keyed = with_keys(docs)
    found = find_passages(keyed.select(F.col("key_").alias("doc_id"), "text"), benchmark)
    hits = stored(found.where(F.size("starts") > 0).select(
        F.col("doc_id").alias("key_"), F.struct("starts", "ends").alias("passages_")).dropDuplicates(["key_"]), "benchmark_passages")

    @F.pandas_udf("string")
    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else cut_words(t, s.tolist(), e.tolist())
                          for t, s, e in zip(text, starts, ends)], dtype=object)

    marked = attach(keyed, hits, "left", F.size("passages_.starts") * 2, "key_")
    # Only texts with a passage leave the JVM.
    hit = F.col("passages_").isNotNull()
    marked = marked.withColumn("cut_", cut(F.when(hit, F.col("text")), "passages_.starts", "passages_.ends"))
    changed = {"text": F.coalesce("cut_", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(hit, F.length("cut_")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return marked.where(~hit | F.col("cut_").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]")).withColumns(changed).select(*docs.columns)


def search_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_passages(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    hits = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda a, n: a + n)
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("starts") > 0).alias("contaminated"))
