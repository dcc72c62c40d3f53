"""Pieces that several corpus operators share: words, hashes, running totals and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.sources.storage import job_dir

# ASCII white space other than the blank; words are runs of anything else.
WHITE = "\t\n\x0b\x0c\r"
ROWS_PER_RANGE = 4_096
# Numbers that may be sent to every executor, 64 MB.
SMALL = 8_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps reuse the result instead of recomputing it, and a lost executor costs no rerun of what came before.
    """
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``key_`` that only rows equal in ``doc_id`` and text share.

    The key is the ``doc_id`` itself wherever that is unique. Rows without one, and rows that repeat one, get a hash of
    both values instead, from 2^61 on, so they come behind all others.
    """
    ids = docs.select(docs["doc_id"].cast("long").alias("doc_id"))
    again = stored(ids.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "repeated_ids")
    number = docs["doc_id"].cast("long")
    if again.isEmpty():
        return docs.withColumn("key_", number)
    hashed = F.shiftrightunsigned(F.xxhash64(number, docs["text"]), 3) + F.lit(1 << 61)
    marked = attach(docs.withColumn("key_", number), again.select(F.col("doc_id").alias("key_"), F.lit(True).alias("again_")),
                    "left", on="key_")
    return marked.withColumn("key_", F.when(F.col("key_").isNull() | F.col("again_").isNotNull(), hashed).otherwise(
        F.col("key_"))).select(*docs.columns, "key_")


def attach(rows: DataFrame, other: DataFrame, how: str, weight: Column | None = None, on: str = "doc_id") -> DataFrame:
    """``rows`` joined with ``other`` on one column, without moving texts if ``other`` is small.

    ``weight`` is how many numbers a row of ``other`` holds. Up to ``SMALL`` of them in all travel to the rows;
    beyond that both sides are shuffled.
    """
    size = other.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return rows.join(F.broadcast(other) if size <= SMALL else other, on, how)


def replace_each(text: Column, characters: str, by: str = "") -> Column:
    """``text`` with each of ``characters`` replaced. Much faster than ``translate`` where they are rare."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def word_array(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space. Null has none."""
    return F.array_remove(F.split(replace_each(F.coalesce(text, F.lit("")), WHITE, " "), " "), "")


def unit_hash(*parts: Column) -> Column:
    """A hash from 0 to 2^63 - 1 of the given values, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 1)


def running_total(df: DataFrame, value: str, order: str, ties: list[str], groups: list[str], out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same group that come before this one.

    ``order`` must be a hash from ``unit_hash``. Its range is cut so that each part holds about
    ``ROWS_PER_RANGE`` rows; parts are totalled first and only rows of one part are sorted together, so a
    group that holds a third of the table is spread over many tasks.
    """
    bits = (df.count() // ROWS_PER_RANGE).bit_length()
    part = "range_" + out
    cut = df.withColumn(part, F.shiftright(order, 63 - bits) if bits else F.lit(0).cast("long"))
    keys = [*groups, part]
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("part_total"))
    offsets = totals.select(
        *[F.col(k).alias(f"of_{k}") for k in keys],
        F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("offset_before"),
    )
    inside = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    rows = cut.withColumn("inside_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = [rows[k].eqNullSafe(offsets[f"of_{k}"]) for k in keys]
    return (
        rows.join(offsets, same)
        .withColumn(out, F.col("offset_before") + F.col("inside_before"))
        .drop(*offsets.columns, "inside_before", part)
    )
