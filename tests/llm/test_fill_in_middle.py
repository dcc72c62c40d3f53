"""Rearranged texts against string slicing, and the way back, on small rows with nulls, repeats and sentinels."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from clickscope.llm import fill_in_middle as infill

# Made up for the test.
TEXTS = ["one\ntwo\nthree\n", "one\ntwo\nthree\n", "no line end", "\n\n\n", "é\nüber\n\nß", "has <M> inside\nx\n",
         "almost <P\n> and S>\n<", "", None, "a\r\nb\x0b\nc", "long line " * 5000 + "\nend\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "plain", k, "x") for k, t in enumerate(TEXTS)] + [(None, "one\ntwo\n", "y", 1, "x"), (0, TEXTS[0], "z", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n long, output string").repartition(3)


def expected(doc_id, text, rearranged=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[k:k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or h[2] % 100 >= rearranged or any(s in text for s in infill.SENTINELS):
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shares", [(100, 50), (40, 0), (100, 100)])
def test_texts_are_cut_and_rearranged(docs, shares):
    got = infill.fill_in_middle(docs, rearranged_percent=shares[0], suffix_first_percent=shares[1]).collect()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert in_order(tuple(r[:6]) for r in got) == in_order(expected(*r, *shares) for r in rows)
    assert all(r["output_sha256"] == sha256(r["output"].encode()).hexdigest() for r in got)


def test_outputs_lead_back_to_the_texts(docs):
    back = infill.restore(infill.fill_in_middle(docs)).collect()
    assert in_order((r["doc_id"], r["text"]) for r in back) == in_order((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert all(r["text_sha256"] == sha256(r["text"].encode()).hexdigest() for r in back)


def test_an_empty_table_gives_an_empty_result(docs):
    assert infill.restore(infill.fill_in_middle(docs.where("false"))).count() == 0


def test_cutting_splits_pieces_and_the_inverse_joins_them():
    table = infill.whole(b"abcdef").cut(0, 2, 2, 6)
    assert [bytes(v) for v in table.views()] == [b"", b"ab", b"", b"cdef", b""]
    assert bytes(table.arranged([3, 0, 1])) == b"cdefab"


@pytest.mark.parametrize("marks", [("<P>", "<P>x", "<M>"), ("ab", "ba", "c"), ("", "b", "c")])
def test_sentinels_that_could_appear_by_chance_are_refused(marks):
    with pytest.raises(ValueError):
        infill.check_sentinels(marks)


def test_registered_columns(spark, sf0001):
    got = infill.rearrange_documents(spark, sf0001)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in got.collect():
        want = expected(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row) == (*want[:5], *(sha256((t or "").encode()).hexdigest() for t in (want[5], texts[row["doc_id"]])))
