"""Importance resampling against a brute-force version on small rows, with nulls, repeats, long words and ties."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from clickscope.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    """Invented texts of random words, one of them very long."""
    rng = np.random.default_rng(4)
    vocabulary = ["Ab", "cd", "é", "longer", "x" * 40, "7", "of", "Ünder"]
    found = [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(0, 60, 80)]
    return [*found, None, "", " - ", "one", "two words", "ab,cd;ab\ncd", "ab " * 40_000, *found[:3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "x", k) for k, t in enumerate(texts)] + [(5, texts[5], "x", 5), (None, texts[7], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, weight string, rank long").repartition(4)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([("of Ünder longer of longer", 1), (None, 2), ("ab cd of", 3)], "text string, n_words int")


def runs(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return len(words), [" ".join(words[k:k + n]).encode() for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def brute_force(docs, target, percent):
    described = [(doc_id, *runs(text)) for doc_id, text in docs]
    counts = []
    for found in ([r for d in described for r in d[2]], [r for t in target for r in runs(t)[1]]):
        counts.append(np.bincount([crc32(r) % 10_000 for r in found], minlength=10_000).tolist())
    all_docs, all_target = map(sum, counts)
    gains = [math.floor(1000 * math.log((t + 1) * (all_docs + 10_000) / ((s + 1) * (all_target + 10_000)))) for s, t in zip(*counts)]
    rows = []
    for doc_id, words, found in described:
        weight = sum(gains[crc32(r) % 10_000] for r in found)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("percent", [5, 60])
def test_drawn_documents_equal_brute_force(docs, target, percent):
    got = resampling.draw(resampling.importance_weights(docs, target), percent=percent)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()], percent)
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_empty_tables_draw_nothing(docs, target):
    assert resampling.draw(resampling.importance_weights(docs.where("false"), target)).count() == 0
    assert resampling.draw(resampling.importance_weights(docs, target.where("false"))).count() == docs.count()


def test_every_run_has_its_own_slot_and_bucket(texts, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 100)
    # Equal hashes must not join different runs.
    monkeypatch.setattr(resampling, "_short_hashes", lambda lanes, starts, size: np.full(len(starts), size % 3, np.uint64))
    for table, slots, text in resampling.interned(pa.array(texts[:40]), 97):
        assert (table.bucket[np.unique(slots)] < 97).all()
        assert table.count.sum() == len(slots) == len(text)
        words = [table.data[a:b] for a, b in zip(table.starts.tolist(), table.ends.tolist())]
        assert len(np.unique(slots)) >= len(set(words))


def test_hashes_of_short_runs_equal_single_ones():
    data = np.random.default_rng(1).integers(0, 256, 400, np.uint8).tobytes()
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = np.arange(0, 300, 7)
    for size in range(1, resampling.LONG):
        parts = [data[s:s + size] for s in starts]
        assert resampling._short_hashes(lanes, starts, size).tolist() == [xxh64_intdigest(p) for p in parts]
        assert resampling._short_crcs(lanes, starts, size).tolist() == [crc32(p) for p in parts]


def test_registered_columns(spark, sf0001):
    got = resampling.resample_documents(spark, sf0001)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    tables = [[tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(*c).collect()]
              for t, c in (("documents", ["doc_id", "text"]), ("benchmark", ["text"]))]
    want = brute_force(tables[0], [t for t, in tables[1]], 5)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((r[0], *r[2:]) for r in want), key=repr)
