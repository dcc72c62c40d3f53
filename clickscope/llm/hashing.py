"""Hashes of the words of many texts at once, and the search for hashes that several texts share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of a task are compared in blocks of about this many before anything is sent.
BLOCK_KEYS = 400_000
BLOCK_TEXTS = 60_000
# Text per range of keys; one range is compared in one piece of memory.
RANGE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(7)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the information of each 64-bit number over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, a run of bytes other than ASCII white space."""
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[np.frombuffer(text, np.uint8)]
    inside = codes != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = codes[starts[0]:]
    starts -= starts[0]
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    return mixed(np.add.reduceat(codes * powers[place], starts))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _STEP + words[k:k + count]
    return mixed(total)


def shared_keys(docs: DataFrame, keys_of: Callable[[bytes], tuple[np.ndarray, list[int]]], notes: list[str],
                count_only: bool) -> DataFrame:
    """For every text, which of its keys also occur in another text.

    ``keys_of`` gives a text's distinct 64-bit keys and one number for each of ``notes``. The result has one row
    per document: ``doc_id``, the notes as long columns, and ``shared``, which is the number of shared keys if
    ``count_only``, else their places in the array of keys as first and end place of each unbroken stretch. Among
    keys that differ, about one in a thousand is reported as well, never the other way round, so callers confirm what
    they find.

    Tasks compare their own texts first and send each key once per block, packed in 32 bits and its range. A key
    that a third of all texts have thus costs one entry per block.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // RANGE_BYTES).bit_length())
    tag_type = np.uint16 if count_only else np.uint32
    names = ["range", "block", "keys", "tags", "texts"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = TaskContext.get().partitionId(), 0
        table: list[list[int]] = []
        keys: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            name = (task << 24) + block
            sizes = np.array([len(k) for k in keys], np.int64)
            joined = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            owner = np.repeat(np.arange(len(keys)), sizes)
            order = np.argsort(joined)
            ordered = joined[order]
            new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(joined) else np.zeros(0, bool)
            alone = new & np.append(new[1:], True) if len(joined) else new
            tags = owner if count_only else np.arange(len(joined))
            rows = []
            cuts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
            edges = np.concatenate(([0], np.searchsorted(ordered, cuts), [len(ordered)]))
            short = (ordered >> np.uint64(32 - bits)).astype(np.uint32)
            for part, (low, high) in enumerate(zip(edges, edges[1:])):
                if low == high:
                    continue
                single = alone[low:high]
                both = np.concatenate((short[low:high][single], short[low:high][new[low:high] & ~single]))
                rows.append((part, name, both.tobytes(), tags[order[low:high][single]].astype(tag_type).tobytes(), None))
            near = np.sort(tags[order[~alone]]).astype(tag_type)
            about = np.concatenate((np.array(table, np.int64), sizes[:, None]), axis=1)
            rows.append((name % (1 << bits), name, None, near.tobytes(), about.tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 3))], names)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                found, about = keys_of(text.as_py() or b"")
                table.append([doc if doc is not None else -1, *about])
                keys.append(found)
                held += len(found)
                if held >= BLOCK_KEYS or len(keys) >= BLOCK_TEXTS:
                    yield flush()
                    table, keys, held, block = [], [], 0, block + 1
        if table:
            yield flush()

    def compare(group: pa.Table) -> pa.Table:
        """Keys of one range that came from several blocks; rows about texts pass through."""
        kept = group.filter(pc.is_valid(group["texts"]))
        sent = group.filter(pc.is_null(group["texts"]))
        keys = [np.frombuffer(k, np.uint32) for k in sent["keys"].to_pylist()]
        tags = [np.frombuffer(t, tag_type) for t in sent["tags"].to_pylist()]
        result = [kept.select(["block", "tags", "texts"])]
        if len(keys) > 1:
            joined = np.concatenate(keys)
            order = np.argsort(joined)
            ordered = joined[order]
            same = ordered[1:] == ordered[:-1]
            several = np.zeros(len(joined), bool)
            several[order] = np.concatenate((same, [False])) | np.concatenate(([False], same))
            start, found = 0, []
            for k, t in zip(keys, tags):
                found.append(t[several[start:start + len(t)]].tobytes())
                start += len(k)
            result.append(pa.table({"block": sent["block"], "tags": pa.array(found, pa.binary()),
                                    "texts": pa.nulls(len(found), pa.binary())}))
        return pa.concat_tables([r.cast(result_type) for r in result])

    def gather(group: pa.Table) -> pa.Table:
        """The findings of one block, sorted back to its texts."""
        about = np.frombuffer(next(t for t in group["texts"].to_pylist() if t is not None), np.int64)
        about = about.reshape(-1, len(notes) + 2)
        tags = np.sort(np.concatenate([np.frombuffer(t, tag_type) for t in group["tags"].to_pylist()])).astype(np.int64)
        columns = {"doc_id": about[:, 0], **{n: about[:, k + 1] for k, n in enumerate(notes)}}
        if count_only:
            columns["shared"] = np.bincount(tags, minlength=len(about))
        else:
            ends = np.cumsum(about[:, -1])
            broken = np.diff(tags) != 1
            cut = np.searchsorted(tags, ends[:-1])
            broken[cut[(cut > 0) & (cut < len(tags))] - 1] = True
            first = tags[np.concatenate(([True], broken))] if len(tags) else tags
            end = tags[np.concatenate((broken, [True]))] + 1 if len(tags) else tags
            cut = np.searchsorted(first, np.concatenate(([0], ends)))
            places = np.stack((first, end), axis=1) - np.repeat(ends - about[:, -1], np.diff(cut))[:, None]
            columns["shared"] = pa.ListArray.from_arrays((cut * 2).astype(np.int32), places.ravel())
        return pa.table(columns)

    result_type = pa.schema([("block", pa.int64()), ("tags", pa.binary()), ("texts", pa.binary())])
    sent = texts.mapInArrow(send, "range int, block long, keys binary, tags binary, texts binary")
    compared = sent.groupBy("range").applyInArrow(compare, "block long, tags binary, texts binary")
    kind = "long" if count_only else "array<long>"
    return compared.groupBy("block").applyInArrow(
        gather, ", ".join(["doc_id long", *[f"{n} long" for n in notes], f"shared {kind}"]))
