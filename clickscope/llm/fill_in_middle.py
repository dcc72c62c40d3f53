"""Rearrange documents so that a model learns to fill in their middle.

A document is a piece table: descriptors ``(buffer, start, end)`` over its unchanged bytes and a buffer of sentinels.
Cutting a text splits a descriptor, an arrangement permutes descriptors, and the inverse permutation brings the text
back. Bytes are only copied when a result is written out; digests stream over the descriptors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickscope.sources.tables import read_table

SENTINELS = ("<P>", "<S>", "<M>")
TEXT, SENTINEL = 0, 1
# Places of (prefix mark, prefix, suffix mark, suffix, middle mark, middle) in each form.
ARRANGEMENTS = {"psm": (0, 1, 2, 3, 4, 5), "spm": (2, 3, 0, 1, 4, 5)}
# Percent of documents that are rearranged, and of those the share in suffix-first form.
REARRANGED, SUFFIX_FIRST = 100, 50
SEED = 7
LINE = re.compile(rb"[^\n]*\n|[^\n]+")
OUTPUT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, "
          "output_sha256 string")
# Texts are written out in batches of about this many bytes.
BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class PieceTable:
    """A text as a row of pieces of two buffers that never change."""

    buffers: tuple[bytes, bytes]
    pieces: tuple[tuple[int, int, int], ...]

    def cut(self, *places: int) -> PieceTable:
        """Splits the pieces at the given places of the whole text, in rising order; a piece may become empty."""
        done, rest = [], list(self.pieces)
        at = 0
        for place in places:
            while at + rest[0][2] - rest[0][1] < place:
                buffer, start, end = rest.pop(0)
                done.append((buffer, start, end))
                at += end - start
            buffer, start, end = rest[0]
            middle = start + place - at
            done.append((buffer, start, middle))
            rest[0] = (buffer, middle, end)
            at = place
        return PieceTable(self.buffers, (*done, *rest))

    def arranged(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def views(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield memoryview(self.buffers[buffer])[start:end]

    def digest(self) -> str:
        done = sha256()
        for view in self.views():
            done.update(view)
        return done.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self.views())


def whole(text: bytes, sentinels: Sequence[str] = SENTINELS) -> PieceTable:
    return PieceTable((text, "".join(sentinels).encode()), ((TEXT, 0, len(text)),))


def check_sentinels(sentinels: Sequence[str]) -> None:
    """Refuses sentinels that could appear anew where two pieces meet."""
    for one in sentinels:
        for other in sentinels:
            overlap = any(one[-k:] == other[:k] for k in range(1, min(len(one), len(other))))
            if not one or overlap or (one is not other and one in other):
                raise ValueError(f"sentinels must not be empty, overlap or contain each other: {one!r}, {other!r}")


def rearranged(text: bytes, cuts: tuple[int, int], form: str, sentinels: Sequence[str] = SENTINELS) -> PieceTable:
    """``text`` cut at two places, with a sentinel before each part, in the order of ``form``."""
    table = whole(text, sentinels).cut(*cuts)
    prefix, middle, suffix = table.pieces
    ends = [len(s.encode()) for s in sentinels]
    marks = [(SENTINEL, sum(ends[:k]), sum(ends[:k + 1])) for k in range(3)]
    parts = (marks[0], prefix, marks[1], suffix, marks[2], middle)
    return PieceTable(table.buffers, parts).arranged(ARRANGEMENTS[form])


def restored(output: bytes, form: str, sentinels: Sequence[str] = SENTINELS) -> PieceTable:
    """The text that ``output`` was made of."""
    table = whole(output, sentinels)
    if form == "plain":
        return table
    order = ARRANGEMENTS[form]
    marks = [sentinels[k // 2].encode() for k in order if k % 2 == 0]
    cuts: list[int] = []
    for mark in marks:
        start = output.index(mark, cuts[-1] if cuts else 0)
        cuts += [start, start + len(mark)]
    # The first piece, before the first sentinel, is empty.
    pieces = table.cut(*cuts).pieces[1:]
    prefix, suffix, middle = (pieces[order.index(k)] for k in (1, 3, 5))
    return PieceTable(table.buffers, (prefix, middle, suffix))


def _choices(doc_id: int | None, seed: int) -> list[int]:
    name = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(name[k:k + 8], 16) for k in range(0, 32, 8)]


def _characters(text: bytes) -> int:
    return len(text.decode())


def fill_in_middle(docs: DataFrame, sentinels: Sequence[str] = SENTINELS, rearranged_percent: int = REARRANGED,
                   suffix_first_percent: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256``.

    Texts are cut between lines (``n`` of them) at two places drawn from a hash of ``seed`` and ``doc_id``, so every
    run cuts alike. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``. Plain texts stay
    as they are: empty ones, those that hold a sentinel, and those beyond ``rearranged_percent``. A null text is empty
    and a null ``doc_id`` draws like an empty one. Repeated rows give equal results, and other columns are ignored.
    """
    check_sentinels(sentinels)
    marks = [s.encode() for s in sentinels]

    def arrange(doc_id: int | None, text: bytes) -> tuple:
        ends = [m.end() for m in LINE.finditer(text)]
        n = len(ends)
        first, second, plain, kind = _choices(doc_id, seed)
        if not text or plain % 100 >= rearranged_percent or any(m in text for m in marks):
            return doc_id, n, "plain", None, None, text, whole(text).digest()
        low, high = (([0, *ends])[k] for k in sorted((first % (n + 1), second % (n + 1))))
        form = "spm" if kind % 100 < suffix_first_percent else "psm"
        result = rearranged(text, (low, high), form, sentinels)
        return doc_id, n, form, _characters(text[:low]), _characters(text[low:high]), bytes(result), result.digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        names = [field.split()[0] for field in OUTPUT.split(", ")]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                rows.append(arrange(doc_id, text.as_py() or b""))
                held += len(rows[-1][5])
                if held >= BATCH_BYTES:
                    yield _batch(rows, types, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, types, names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(run, OUTPUT)


def _batch(rows: list[tuple], types: Sequence[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays([c.cast(pa.string()) if c.type == pa.binary() else c for c in columns], names)


def restore(outputs: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``text`` and ``text_sha256``, rebuilt from ``output`` and ``form`` alone.

    All columns but ``output`` are kept; columns that already have the two names are replaced.
    """
    kept = [c for c in outputs.columns if c.lower() not in ("output", "text", "text_sha256")]
    fields = outputs.select(*kept).schema.add("text", "string").add("text_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form_").to_pylist()
            tables = (restored(t.as_py() or b"", f, sentinels)
                      for t, f in zip(batch.column("output_").cast(pa.large_binary()), forms))
            found = [(bytes(t), t.digest()) for t in tables]
            texts, digests = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                [*batch.schema.names[:-2], "text", "text_sha256"])

    return outputs.select(*kept, outputs["form"].alias("form_"), outputs["output"].alias("output_")).mapInArrow(run, fields)


def rearrange_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The form and digest of every rearranged document, and of the text rebuilt from it."""
    return restore(fill_in_middle(read_table(spark, table_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "text_sha256").withColumnRenamed(
        "text_sha256", "restored_sha256")
