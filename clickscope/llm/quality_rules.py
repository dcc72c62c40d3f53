"""Rule-based cleaning that judges lines first and documents afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import WHITE, replace_each, word_array
from clickscope.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
WINDOW = 3
# A line of more blanks than this is prose and has to end a sentence somewhere.
PROSE_WORDS = 8
# A document is rejected when less than this share of its word characters is left after cleaning.
MIN_KEPT_SHARE = 0.7
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "cookie settings",
    "enable javascript", "released under", "licensed under", "click here", "sign up for", "subscribe to our",
    "lorem ipsum",
)
SENTENCE_END = "[.!?\u2026\u3002\u0964\u061f]"
HAS_WORD = r"[^\x20\x09-\x0D]"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(replace_each(text, characters))


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, symbol noise, shouting, boilerplate or prose without an end."""
    lower = F.lower(line)
    boilerplate = F.lit(False)
    for phrase in BOILERPLATE:
        boilerplate = boilerplate | lower.contains(phrase)
    return (
        (_count(line, "|") >= 3)
        | (_count(line, SYMBOLS) * 10 > F.length(line))
        | ((F.length(line) >= 20) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"))
        | (~line.rlike(SENTENCE_END) & (_count(line, " ") >= PROSE_WORDS))
        | boilerplate
    )


def _repeated_words(words: str, hashes: str) -> Column:
    """Words covered by windows that occur twice or more in the array column ``words``.

    ``hashes`` holds one sorted number per window: a hash above, the window's place below. Equal windows are
    neighbours; the words themselves then decide whether two neighbours are equal.
    """
    def at(value: Column) -> Column:
        return value.bitwiseAND(F.col("places") - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        near = a.bitwiseXOR(b).between(0, F.col("places") - 1)
        for k in range(WINDOW):
            near = near & (F.get(words, at(a) + k) == F.get(words, at(b) + k))
        return near

    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.lit(0), F.size(hashes) - 1)),
                       lambda a, b: F.when(same(a, b), F.array(at(a), at(b))))
    starts = F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs))))
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(starts, nothing, lambda acc, s: F.struct(
        (acc["words"] + s + WINDOW - F.greatest(s, acc["end"])).alias("words"), (s + WINDOW).alias("end")))["words"]


def clean_lines(docs: DataFrame) -> DataFrame:
    """Adds to each document its counts, its cleaned text and the verdict.

    New columns: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text,
    kept_share, kept``. Lines that fail a rule or repeat an earlier line are removed. A document is kept unless it
    has under 50 words, repeats itself in over half of them, or loses more than 30% of its word characters.
    A null or empty text has no words and is not kept; ``clean_text`` of a null text is empty. Only the columns
    ``doc_id`` and ``text`` of ``docs`` are used. Every document is judged by itself, in one pass.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    split = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", word_array(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    sized = split.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "places", F.pow(F.lit(2), F.length(F.bin("n_words"))).cast("long"))
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.slice("words", 1, F.greatest(F.lit(0), F.size("words") - WINDOW + 1)),
        lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)]).bitwiseAND(-F.col("places")).bitwiseOR(
            i.cast("long")))).otherwise(F.array().cast("array<bigint>"))
    with_word = F.filter("lines", lambda line: line.rlike(HAS_WORD))
    ordered = sized.withColumn("hashes", F.sort_array(windows)).withColumn("full_lines", with_word)
    kept_lines = F.filter(F.array_distinct("full_lines"), lambda line: ~line_fails(line))
    counted = ordered.select(
        "doc_id", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words", "hashes").alias("n_repeat_words"),
        F.array_join(kept_lines, "\n").alias("clean_text"),
    )
    letters = F.length(replace_each(F.col("clean_text"), WHITE + " "))
    share = letters / F.greatest(F.col("word_chars"), F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.withColumn("base_failed", failed).withColumn("kept_share", share).withColumn(
        "kept", ~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT_SHARE))


def judge_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and the keep-or-reject verdict of every document."""
    return clean_lines(read_table(spark, table_dir, "documents")).drop("clean_text")
