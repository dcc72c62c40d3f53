"""The corpus pipeline from end to end on made-up documents, with copies, benchmark text and odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from clickscope.llm import decontamination, mixing, near_duplicates, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PARTS = {"xa": ["tho", "wer", "ing", "ck", "mo"], "xb": ["ña", "ción", "ue", "lla", "ro"]}
LEAK = "this made up question stands in the benchmark word for word today"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(6)
    make = lambda lang, n: "\n".join(" ".join("".join(rng.choice(PARTS[lang], 3)) for _ in range(9)) for _ in range(n))
    rows = []
    for k in range(240):
        lang = "xa" if k % 2 else "xb"
        rows.append((k, make(lang, 1 + k % 6), lang, ["big", "mid", "rare"][min(k % 12, 2)]))
    rows += [(1000 + k, rows[k][1], rows[k][2], "mid") for k in range(5)]
    rows += [(2000, f"{rows[9][1]}\n{LEAK}\n{rows[11][1]}", "xa", "big"), (2001, None, "xa", "big"), (2002, "12 !", None, "void"),
             (2003, None, "xa", "void"), (None, make("xa", 4), "xa", "mid"), (30, make("xb", 4), "xb", "mid")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_result_trains_in_order_with_whole_texts(spark, tables):
    folder, rows = tables
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    got = result.collect()
    given = {(r[0], r[1]) for r in rows}
    changed = {r["doc_id"] for r in got if (r["doc_id"], r["text"]) not in given}
    assert changed == {2000}
    assert all(LEAK not in r["text"] and r["n_chars"] == len(r["text"]) for r in got)
    ids = {r["doc_id"] for r in got}
    assert not ids & {1000, 1001, 1002, 1003, 1004, 2001, 2002, 2003}
    assert {None, 30} <= ids and len({r["text"] for r in got if r["doc_id"] == 30}) == 2
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    assert len(shards) == sharding.SHARDS
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for part in shards.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))


def test_shards_keep_the_order_of_the_table(spark):
    rows = spark.range(3000).selectExpr("id % 1500 as doc_id", "cast(id as string) as text", "id as place", "'x' as shard")
    got = sharding.shard_in_order(rows, 7).collect()
    assert {r["place"] for r in got} == set(range(3000)) and len(got) == 3000
    for shard in range(7):
        places = [r["place"] for r in sorted((r for r in got if r["shard"] == shard), key=lambda r: r["slot"])]
        assert places == sorted(places) and len(places) in (428, 429)
    assert sharding.shard_in_order(rows.where("false")).count() == 0


def test_two_uses_of_a_document_lie_apart(spark):
    """A source that is used twice goes through all its documents before it starts over."""
    words = " ".join(["word"] * 20)
    docs = spark.createDataFrame([(k, f"{k} {words}", "xa", "a" if k < 20 else "b", 0) for k in range(400)], SCHEMA)
    order = [r["doc_id"] for r in mixing.training_order(docs).collect()]
    uses = defaultdict(list)
    for place, doc_id in enumerate(order):
        uses[doc_id].append(place)
    twice = [p for p in uses.values() if len(p) == 2]
    assert len(twice) > 15 and min(b - a for a, b in twice) > len(order) / 10


def test_a_source_without_words_is_not_used(spark):
    docs = spark.createDataFrame([(1, None, "xa", "void", 0), (2, "", "xa", "void", 0), (3, "a b c", "xa", "b", 5)], SCHEMA)
    got = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    assert got[1]["target"] == got[2]["target"] == 0 and got[1]["taken"] == 0 and got[3]["taken"] > 0
    assert {r["text"] for r in mixing.training_order(docs).collect()} == {"a b c"}


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(1, one), (7, one), (7, other), (7, other), (None, f"{other} more"), (None, None)]
    docs = spark.createDataFrame([(k, t, "xa", "s", 0) for k, t in rows], SCHEMA)
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert (1, one) in {(r["doc_id"], r["text"]) for r in kept}
    assert sum(r["text"] is not None and re.match("b0 ", r["text"]) is not None for r in kept) == 1
    assert len(kept) == 3
    benchmark = spark.createDataFrame([("x", " ".join(other.split()[5:20]))], "item_id string, text string")
    clean = {(r["doc_id"], r["text"]) for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert {(1, one), (7, one), (None, None)} <= clean
    assert all("b5 b6" not in (t or "") for _, t in clean) and len(clean) == 5
