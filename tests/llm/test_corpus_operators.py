"""Corpus operators against brute-force versions on small rows, with nulls, copies, ties and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickscope.llm import (
    decontamination,
    graph,
    hashing,
    language,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_passages,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shared string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, edited copies, a shared passage, and odd rows."""
    rng = np.random.default_rng(3)
    vocabulary = [f"{a}{b}" for a in ("ba", "ce", "Di", "fo", "gu", "é") for b in ("la", "me", "ri", "so", "tu")]
    make = lambda n: " ".join(rng.choice(vocabulary, n))
    base, passage = make(120), make(30)
    found = [make(int(n)) for n in rng.integers(1, 200, 40)]
    found += [base] * 4 + [base.upper()]
    for k in range(25):
        words = base.split()
        words[int(rng.integers(120))] = f"edit{k}"
        found.append(" ".join(words))
    found += [f"{make(20)}\n{passage}\t{make(15)}" for _ in range(12)]
    return [*found, None, "", "  \n ", "one", "one", "a b c d e", "a b c d e", "12 34 !!", "x" * 5000, make(4000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "aa" if k % 2 else None, [None, "s1", "s2", "s3"][min(k % 7, 3)], len(t or ""), "x", "y")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    sets = []
    for t in texts:
        w = SPACE.findall(lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 25
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(group))


def test_signatures_meet_for_every_linked_pair():
    """Random sets at the edge of the similarity, with many frequent members, always share an index entry."""
    rng = np.random.default_rng(5)
    counts = {k: int(rng.choice([2, 15, 30, 900])) for k in range(600)}
    checked = 0
    for _ in range(1500):
        size = int(rng.integers(2, 120))
        one = set(rng.choice(600, size, replace=False).tolist())
        other = set(one)
        for _ in range(int(rng.integers(0, size // 8 + 2))):
            other ^= {int(rng.integers(600))}
        if 100 * len(one & other) < 80 * len(one | other) or one == other:
            continue
        checked += 1
        entries = []
        for s in (one, other):
            keys = np.array(sorted(s), np.uint64)
            entries.append(set(near_duplicates.signatures(
                len(s), np.array([counts[int(k)] for k in keys]), keys).tolist()))
        assert entries[0] & entries[1]
    assert checked > 300


def without_repeats(texts):
    """For each text its number of words, of removed words, and what is left."""
    words = [SPACE.findall(t or "") for t in texts]
    first, expected = {}, {}
    for k, w in enumerate(words):
        gone = set()
        for at in range(len(w) - 12):
            if first.setdefault(tuple(w[at:at + 13]), k) < k:
                gone.update(range(at, at + 13))
        expected[k] = (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))
    return expected


def test_repeated_passages_equal_brute_force(docs, texts, nothing):
    expected = without_repeats(texts)
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == expected
    assert sum(e[1] for e in expected.values()) > 1000
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_frequent_line_is_searched_in_many_blocks(spark, monkeypatch):
    """A line of 12 words in 1,500 invented texts, each time between other words, some of them equal by chance."""
    rng = np.random.default_rng(6)
    line = " ".join(f"line{k}" for k in range(12))
    make = lambda: " ".join(f"w{k}" for k in rng.integers(0, 100_000, 12))
    texts = [f"{make()} a{rng.integers(900)} {line} b{rng.integers(900)} {make()}" for _ in range(1500)]
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 20_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = without_repeats(texts)
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeats(docs).collect()} == expected
    assert 500 < sum(e[1] > 0 for e in expected.values()) < 1500


def test_passages_of_rows_that_share_an_id(spark):
    """Invented rows: two texts share an id and both repeat a passage of the first document; one id is missing."""
    words = [f"w{k}" for k in range(60)]
    passage = " ".join(words[:20])
    rows = [(1, " ".join(words[:30])), (2, f"{passage} left"), (2, f"other {passage}"), (None, f"{passage} too"),
            (3, "same words " * 9), (3, "same words " * 9)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in got) == [
        (0, "too"), (1, rows[0][1]), (2, "left"), (2, "other"), (3, rows[4][1].strip()), (3, rows[4][1].strip())]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages_equal_brute_force(spark, docs, texts, nothing, block_bytes):
    items = [(1, texts[45]), (2, "One!"), (3, None), (4, texts[70][10:150]), (5, "not in any text"), (5, "A b, c")]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    phrases = defaultdict(set)
    for item, text in items:
        w = fold(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[k:k + 10])].add(str(item))
    expected = {}
    for k, t in enumerate(texts):
        w, hit, found = fold(t), set(), set()
        for size in {len(p) for p in phrases}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in phrases:
                    found |= phrases[tuple(w[at:at + size])]
                    hit.update(range(at, at + size))
        expected[k] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], sum(r["ends"]) - sum(r["starts"]), r["items"])
           for r in decontamination.find_passages(docs, benchmark, block_bytes).collect()}
    assert got == expected
    clean = decontamination.remove_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert decontamination.find_passages(clean, benchmark).where(F.size("starts") > 0).count() == 0
    untouched = {k for k, e in expected.items() if not e[1]}
    kept = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert {k: kept[k] for k in untouched} == {k: texts[k] for k in untouched}
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where(F.size("starts") > 0).count() == 0


def test_suffixes_are_sorted():
    text = np.array([0, 3, 1, 2, 1, 2, 0, 1, 2, 1, 2, 0, 1, 2])
    index = decontamination.FmIndex(text)
    low, high = index.search(np.array([[1, 2], [2, 1], [3, 3], [9, 0]]), np.array([2, 2, 2, 1]))
    assert (high - low).tolist() == [5, 2, 0, 0]
    assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == [2, 4, 7, 9, 12]


def test_quality_counts_equal_brute_force(docs, texts, nothing):
    expected = {}
    for k, t in enumerate(texts):
        w, t = SPACE.findall(t or ""), t or ""
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        covered = {i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if SPACE.search(x)]
        expected[k] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                       len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w))
    got = quality_rules.clean_lines(docs)
    assert {r[0]: tuple(r[1:]) for r in got.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()} == expected
    assert got.where("kept and base_failed").count() == 0
    assert quality_rules.clean_lines(nothing).count() == 0


def test_bad_lines_go(spark):
    prose = "\n".join(f"Line {k} has words that differ from line {k + 70} by number {k * k}." for k in range(12))
    menu = "\n".join(f"home{k} | news{k} | about{k} | shop{k} | help{k} | more{k}" for k in range(12))
    rows = spark.createDataFrame([(1, f"{prose}\nAll rights reserved, 2020"), (2, menu)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.clean_lines(rows).collect()}
    assert got[1]["kept"] and got[1]["clean_text"] == prose
    assert not got[2]["kept"] and got[2]["clean_text"] == ""


def test_shards_differ_by_one_row_at_most(spark, docs, texts, nothing):
    rows = sharding.assign_shards(docs, shards=7, virtual_nodes=16).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(nothing).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = (sharding.assign_shards(rows, shards=n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (9, 10))
    moved = before.join(after, "doc_id").where("s9 != s10").count()
    assert moved < 0.35 * 6000


def test_mix_meets_targets(docs, texts, nothing):
    rows = mixing.mix_sources(docs).collect()
    sizes = {k: len(SPACE.findall(t or "")) for k, t in enumerate(texts)}
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and r["taken"] <= 2 * r["size"]
        by_source[r["source"]].append(r)
    left, weights = 1.5 * sum(sizes.values()), dict(zip(["s1", "s2", "s3", None], [5, 2, 1, 5]))
    targets, open_ = {}, set(weights)
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * by_source[s][0]["source_size"]}
        if not full:
            targets |= share
            break
        for s in full:
            targets[s] = 2 * by_source[s][0]["source_size"]
            left -= targets[s]
        open_ -= full
    for source, members in by_source.items():
        assert members[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in members) - targets[source]) <= 1
    order = [r["passes"][0]["position"] for r in rows if r["passes"]]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    assert mixing.training_order(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def partial_matching(counts, text):
    """Bits for the last byte of ``text``, by walking from the longest context to the empty one."""
    bits, ruled_out = 0.0, set()
    for k in range(language.ORDER, -1, -1):
        after = {c[-1]: n for c, n in Counter({c[-k - 1:]: 0 for c in counts}).items() if c[:-1] == text[-k - 1:-1]}
        for c, n in counts.items():
            if c[-k - 1:-1] == text[-k - 1:-1]:
                after[c[-1]] += n
        left = {b: n for b, n in after.items() if b not in ruled_out}
        total = sum(left.values()) + len(left)
        if text[-1] in left:
            return bits + np.log2(total / left[text[-1]])
        if left:
            bits += np.log2(total / len(left))
        ruled_out |= set(left)
    return bits + np.log2(language.SYMBOLS - len(ruled_out))


def test_code_lengths_are_exact():
    """Code lengths equal a plain walk through the contexts, and the chances of all bytes sum to one."""
    rng = np.random.default_rng(1)
    text = np.concatenate((rng.integers(97, 103, 400), rng.integers(200, 256, 60), rng.integers(97, 100, 200))).astype(np.uint8)
    codes, n = np.unique(language.contexts(text, np.array([0, 300])), return_counts=True)
    tree = language.Tree(codes, n)
    counts = {int(c).to_bytes(4): int(m) for c, m in zip(codes, n)}
    others = [b for b in range(256) if not 65 <= b <= 90]
    for context in (b"abc", b"aba", b"zab", b"zzc", b"zzz", b"\0\0\0", b"\0\0a"):
        strings = [context + bytes([b]) for b in others]
        bits = tree.bits(np.array([int.from_bytes(t) for t in strings], np.uint32))
        assert np.isclose(np.exp2(-bits.astype(float)).sum(), 1, atol=1e-4)
        assert np.allclose(bits, [partial_matching(counts, t) for t in strings], atol=1e-3)


def test_languages_are_told_apart(spark, nothing):
    """Two invented languages with different letter patterns; a third of the texts is held out."""
    rng = np.random.default_rng(2)
    parts = {"xa": ["tho", "wer", "ing", "ck"], "xb": ["ña", "ción", "ue", "lla"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(12)), lang)
            for k, lang in enumerate(["xa", "xb"] * 60)]
    odd = [(900, None, "xa"), (901, "", "xb"), (902, "12 34 !?", "xa"), (903, "thower ingck", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where(~language.held_out()))
    got = {r["doc_id"]: r for r in language.predict_languages(docs, model).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang in rows)
    assert [got[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "xa"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["doc_id"] for r in language.keep_identified(docs, model).collect()} == set(range(120)) | {903}
    untaught = language.predict_languages(docs, language.fit_languages(nothing))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_texts_in_no_learned_language_go(spark):
    """Two invented languages; beside them another language, program code and random letters, all without a label."""
    rng = np.random.default_rng(8)
    parts = {"xa": ["tho", "wer", "ing", "ck"], "xb": ["ña", "ción", "ue", "lla"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(1 + k % 40)), lang)
            for k, lang in enumerate(["xa", "xb"] * 150)]
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "for (int i = 0; i < n; ++i) { sum += a[i] * b[i]; }",
               "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 300))]
    docs = spark.createDataFrame(
        [*rows, *[(900 + k, text, None) for k, text in enumerate(foreign)]], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(300))


def test_grades_follow_ratings(spark, nothing):
    """Made-up rated texts: bad words lower the grade."""
    rng = np.random.default_rng(4)
    plain = [f"w{k}" for k in range(50)]
    rows = [(k, " ".join([*rng.choice(plain, 30), *["awful", "nasty"][:2 - k % 3]]), k % 3) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, 2), (901, "w1", None)], "doc_id long, text string, grade int")
    model = quality_model.fit_quality(docs.where("doc_id % 5 != 0"))
    assert (np.diff(model.thresholds) > 0).all()
    got = {r["doc_id"]: r for r in quality_model.grade_texts(docs, model).collect()}
    test = [r for r in rows if r[0] % 5 == 0]
    assert np.mean([(got[k]["tail_probability"] >= 0.5) == (grade == 2) for k, _, grade in test]) > 0.9
    assert quality_model.grade_texts(nothing, quality_model.fit_quality(nothing.withColumn("grade", F.lit(1)))).count() == 0


def test_components(spark):
    chain = [(k, k + 1) for k in range(100, 140)] + [(7, 5), (5, 9), (3, 3)]
    got = dict(graph.components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{k: 100 for k in range(100, 141)}, 5: 5, 7: 5, 9: 5}


def test_word_hashes_see_words():
    one, other = (hashing.word_hashes(t.encode()) for t in ("  ab é\nab ", "ab\té ab"))
    assert one.tolist() == other.tolist() and one[0] == one[2] != one[1]
    assert hashing.word_hashes(b"AB", True).tolist() == hashing.word_hashes(b"ab", True).tolist()
    assert len(hashing.word_hashes(b" \n")) == 0


def test_usual_code_length_is_the_median_of_all_texts(spark):
    # Made-up texts of two languages; most are short, so a part of them has another median.
    docs = spark.range(2400).selectExpr(
        "id as doc_id", "if(id % 2 = 0, 'xa', 'xb') as lang",
        "concat(if(id % 2 = 0, 'tho wer ing ', 'zup lla ror '), repeat(if(id % 2 = 0, 'ck', 'ue'), cast(id % 37 as int)), id * id) as text")
    model = language.fit_languages(docs.where("doc_id < 200"))
    rates = {}
    for r in language.predict_languages(docs, model).where("lang_pred = lang").collect():
        rates.setdefault(r["lang"], []).append(round(r["lang_bits"] / len(r["text"]), 3))
    usual = language.usual_bits(docs, model)
    assert usual == pytest.approx({k: float(np.median(v)) for k, v in rates.items()}, abs=2e-3 / 2)
