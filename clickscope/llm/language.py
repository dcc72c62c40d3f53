"""Language identification by prediction by partial matching.

For each language a tree of contexts of up to three bytes is counted once and then frozen. A byte unseen in
its context escapes to the next shorter one, where bytes already ruled out don't count. The number of bits a
language needs to spell out a text is then exact, and the language that needs the fewest wins.

Trees are kept as sorted arrays of the contexts that occur, so all byte values have symbols of their own and memory
follows what the training texts hold. Equal stretches of a block of text are looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import unit_hash
from clickscope.sources.tables import read_table

ORDER = 3
# All byte values but A-Z, which count as a-z.
SYMBOLS = 230
# Language models are counted on about this many texts of each language.
TEXTS_PER_LANGUAGE = 3_000
MIN_SCORE = 0.5
# A text that needs more than this many times the usual bits is in none of the languages. Short texts vary more, so
# every text may spend as much as if it were a little longer.
FAR, SPARE_BYTES = 2.0, 8
UNKNOWN = "und"
BLOCK = 1 << 19
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each text begins and ends; null texts are empty."""
    raw = texts.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64, len(raw) + 1, raw.offset * 8)
    data = raw.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


def contexts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it as one number, A-Z as a-z; a text begins as if after zeros."""
    data = _FOLD[data]
    code, back = data.astype(np.uint32), data
    for k in range(1, ORDER + 1):
        back = np.concatenate((np.zeros(1, np.uint8), back[:-1]))
        back[starts] = 0
        code |= back.astype(np.uint32) << np.uint32(8 * k)
    return code


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``contexts`` of all bytes of ``texts``, in pieces of bounded size however long a text is.

    With each piece come the places in it at which a text begins or goes on, and which texts those are.
    """
    data, ends = _flat(texts)
    low = ends[0]
    while low < ends[-1]:
        high = min(low + BLOCK, ends[-1])
        first = max(low - ORDER, ends[0])
        inside = ends[:-1][(ends[:-1] >= first) & (ends[:-1] < high) & (ends[1:] > ends[:-1])]
        codes = contexts(data[first:high], inside - first)[low - first:]
        begins = np.concatenate(([low], inside[inside > low]))
        yield codes, begins - low, np.searchsorted(ends, begins, "right") - 1
        low = high


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in the sorted array ``among``, and whether it is there."""
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return place, among[place] == values


@dataclass
class Level:
    """The contexts of one length and the bytes seen after them; all in bits."""

    strings: np.ndarray  # context and byte as one number, sorted
    seen: np.ndarray  # log2 of how often each string occurred
    contexts: np.ndarray  # sorted
    total: np.ndarray  # per context, log2 of all its occurrences and escapes
    escape: np.ndarray  # bits of an escape
    # The same when a context of the next longer kind was left by an escape: what it has seen is ruled out here.
    total_after: np.ndarray
    escape_after: np.ndarray


def _costs(occurrences: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context spends one escape count per distinct byte it has seen; one with nothing left is passed for free."""
    total = np.log2(np.maximum(occurrences + kinds, 1))
    return total.astype(np.float32), np.where(kinds > 0, total - np.log2(np.maximum(kinds, 1)), 0).astype(np.float32)


class Tree:
    """The byte contexts of one language with their frozen counts, from the longest ones to the empty one."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels: list[Level] = []
        longer = None
        for k in range(ORDER, -1, -1):
            strings, place = np.unique(codes & np.uint32((1 << 8 * (k + 1)) - 1), return_inverse=True)
            seen = np.bincount(place, counts)
            context, owner = np.unique(strings >> np.uint32(8), return_inverse=True)
            occurrences, kinds = np.bincount(owner, seen), np.bincount(owner)
            after = np.zeros(0), np.zeros(0)
            if longer is not None:
                # Whatever a longer context has seen, the shorter one has seen as well.
                strings_before, contexts_before = longer
                parent = _find(contexts_before & np.uint32((1 << 8 * k) - 1), context)[0]
                child = _find(strings_before & np.uint32((1 << 8 * (k + 1)) - 1), strings)[0]
                of = _find(strings_before >> np.uint32(8), contexts_before)[0]
                after = (occurrences[parent] - np.bincount(of, seen[child]), kinds[parent] - np.bincount(of))
            self.levels.append(Level(strings, np.log2(seen).astype(np.float32), context,
                                     *_costs(occurrences, kinds), *_costs(*after)))
            longer = strings, context

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """The exact code length of the last byte of each of ``codes`` after the bytes before it."""
        bits = np.zeros(len(codes), np.float32)
        open_, before = np.arange(len(codes)), np.full(len(codes), -1)
        for k, level in zip(range(ORDER, -1, -1), self.levels):
            string = codes[open_] & np.uint32((1 << 8 * (k + 1)) - 1)
            context, known = _find(string >> np.uint32(8), level.contexts)
            total, escape = level.total[context], np.where(known, level.escape[context], 0)
            left = before >= 0
            total[left], escape[left] = level.total_after[before[left]], level.escape_after[before[left]]
            place, hit = _find(string, level.strings)
            bits[open_] += np.where(hit, total - level.seen[place], escape)
            open_, before = open_[~hit], np.where(known, context, -1)[~hit]
        bits[open_] += np.log2(SYMBOLS - len(self.levels[-1].strings))
        return bits


@dataclass
class LanguageModels:
    """One frozen tree for each language."""

    languages: list[str]
    trees: list[Tree]


def _training_texts(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """About ``texts_per_language`` texts of each language, chosen by a hash of the text's key."""
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    place = unit_hash(F.lit("language"), F.col("doc_id")) / F.lit(2.0**63)
    # One row per language.
    return labelled.join(F.broadcast(sizes), "lang").where(place * F.col("texts") < texts_per_language).select(
        "lang", "text")


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Models of the languages in ``labelled`` (columns ``doc_id, text, lang``).

    Rows with a null text or language teach nothing. Counting runs in Spark tasks; the driver receives one number
    for each distinct string of four bytes in the sampled texts of a language.
    """
    sample = _training_texts(labelled.where("text is not null and lang is not null"), texts_per_language)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, spoken = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for codes, begins, owners in blocks(batch.column("text")):
                lang = np.repeat(spoken[owners], np.diff(np.append(begins, len(codes))))
                found, n = np.unique(codes + (lang << 32), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[found >> 32], pa.string()), pa.array(found & 0xFFFFFFFF), pa.array(n)],
                    names=["lang", "code", "n"])

    summed = sample.mapInArrow(count_contexts, "lang string, code long, n long").groupBy("lang", "code").agg(
        F.sum("n").alias("n")).toPandas()
    trees = {lang: Tree(rows["code"].to_numpy().astype(np.uint32), rows["n"].to_numpy()) for lang, rows in summed.groupby("lang")}
    return LanguageModels(sorted(trees), [trees[lang] for lang in sorted(trees)])


def text_bits(texts: pa.Array, model: LanguageModels) -> np.ndarray:
    """Bits that each language needs for each whole text."""
    bits = np.zeros((len(texts), len(model.languages)))
    for codes, begins, owners in blocks(texts):
        distinct, place = np.unique(codes, return_inverse=True)
        for column, tree in enumerate(model.trees):
            bits[owners, column] += np.add.reduceat(tree.bits(distinct)[place], begins, dtype=np.float64)
    return bits


def predict_languages(docs: DataFrame, model: LanguageModels) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_bits`` to all columns of ``docs``, replacing columns of these names.

    ``score`` is the winner's share if each language is weighted by 2 to the minus its code length, and ``lang_bits``
    is the winner's code length. Texts that are null or have no letter, and all texts when no language was learned,
    get ``und`` and 0.
    """
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "lang_bits")]
    languages = np.array([*model.languages, UNKNOWN], object)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fields = docs.select(*rest).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, values = list(batch.schema.names[:-1]), list(batch.columns[:-1])
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            best, share, least = np.full(len(known), len(languages) - 1), np.zeros(len(known)), np.zeros(len(known))
            if len(languages) > 1 and known.any():
                bits = text_bits(batch.column("text"), shared.value)
                best = np.where(known, bits.argmin(1), best)
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                share = np.where(known, 1 / odds, 0.0)
                least = np.where(known, bits.min(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*values, pa.array(languages[best], pa.string()), pa.array(share), pa.array(least)],
                names=[*names, "lang_pred", "score", "lang_bits"])

    flagged = docs.select(*rest, has_letter.alias("has_letter_"))
    return flagged.mapInArrow(score, fields.add("lang_pred", "string").add("score", "double").add(
        "lang_bits", "double"))


def held_out(doc_id: str = "doc_id"):
    """The third of all documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def usual_bits(labelled: DataFrame, model: LanguageModels) -> dict[str, float]:
    """The median bits per byte of each language's texts, to three digits, over all texts that are given.

    ``model`` should not have learned from them. Rounding keeps the distinct values of a language few.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    rates = predict_languages(known, model).where("lang_pred = lang").groupBy("lang").agg(
        F.median(F.round(F.col("lang_bits") / F.octet_length("text"), 3)).alias("usual"))
    return {row["lang"]: row["usual"] for row in rates.collect()}


def keep_identified(docs: DataFrame, model: LanguageModels, min_score: float = MIN_SCORE,
                    usual: dict[str, float] | None = None) -> DataFrame:
    """The documents, all columns, that are in one of the learned languages with at least ``min_score``.

    The score only compares the learned languages with each other. With the ``usual`` bits per byte of each language,
    texts that are far from all of them go as well: other languages, program code, random letters. A language that
    ``usual`` does not name has no such limit.
    """
    known = predict_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    if usual:
        rate = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair])[F.col("lang_pred")]
        limit = FAR * rate * (F.octet_length("text") + SPARE_BYTES)
        known = known.where(F.coalesce(F.col("lang_bits") <= limit, F.lit(True)))
    return known.select(*[known[c] for c in docs.columns])


def identify_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The predicted language of every document, by models that learn from two thirds of them."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
