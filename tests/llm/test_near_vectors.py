"""Near-duplicate vectors against all pairs in double precision, with odd vectors, copies and crowded cells."""

from __future__ import annotations

import numpy as np
import pytest

from clickscope.llm import near_vectors


@pytest.fixture(scope="module")
def vectors():
    """Random directions, tight and loose groups around some of them, copies, and vectors that can't be compared."""
    rng = np.random.default_rng(2)
    found = list(rng.standard_normal((200, 24)))
    for center, size, noise in ((0, 60, 0.05), (1, 30, 0.2), (2, 5, 0.3)):
        found += [found[center] + noise * rng.standard_normal(24) for _ in range(size)]
    found += [found[3]] * 40 + [found[4] * 7.5, -found[4]]
    rows = [v.astype(np.float32).tolist() for v in found]
    broken = [None, [], [0.0] * 24, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf"), *rows[0][1:]], rows[0][:12]]
    return rows + broken + broken


def all_pairs(ids, vectors):
    able = [k for k, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {k: set() for k in range(len(ids))}
    for a in able:
        for b in able:
            x, y = (np.array(vectors[k], float) for k in (a, b))
            if a != b and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.9:
                links[a].add(b)
    group = list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for a, others in links.items():
            low = min([group[a], *(group[b] for b in others)])
            changed |= low < group[a]
            group[a] = low
    lowest = {g: min(ids[k] for k in range(len(ids)) if group[k] == g) for g in set(group)}
    return sorted((ids[k], len(links[k]), lowest[group[k]]) for k in range(len(ids)))


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 25])
def test_links_equal_all_pairs(spark, vectors, monkeypatch, block):
    """Small blocks spread one cell over many groups; every pair still counts once."""
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    ids = [(7 * k) % 1009 for k in range(len(vectors))]
    rows = spark.createDataFrame([(k, v, 0, 1) for k, v in zip(ids, vectors)],
                                 "vec_id long, embedding array<float>, n_links int, node int").repartition(5)
    assert sorted(map(tuple, near_vectors.near_vectors(rows).collect())) == all_pairs(ids, vectors)


def test_repeated_ids_are_vectors_of_their_own(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, [1.0, 0.01]), (4, [-1.0, -1.0])],
                                 "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_vectors.near_vectors(rows).collect())) == [
        (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]
    assert near_vectors.near_vectors(rows.where("false")).count() == 0


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(3).normal(0, 2, (500, 8))
    found = near_vectors.nearest_lattice_points(points)
    doubled = np.round(2 * found)
    assert (doubled == 2 * found).all() and (found.sum(1) % 2 == 0).all() and ((doubled % 2).std(1) == 0).all()
    near = found[:, None] + near_vectors.SHORTEST
    assert (((points[:, None] - near) ** 2).sum(-1).min(1) >= ((points - found) ** 2).sum(1) - 1e-9).all()


def test_most_pairs_at_the_limit_meet():
    rng = np.random.default_rng(4)
    one, off = rng.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (one * off).sum(1, keepdims=True) * one
    other = 0.9 * one + np.sqrt(1 - 0.81) * off / np.linalg.norm(off, axis=1, keepdims=True)
    lattice = near_vectors.Lattice(64)
    a, b = lattice.place(one), lattice.place(other)
    met = ((b == a[:, :, :1]) | (a == b[:, :, :1])).any((1, 2))
    close = np.bitwise_count(lattice.sketch(one) ^ lattice.sketch(other)).sum(1) <= near_vectors.most_apart(0.9)
    assert (met & close).mean() > 0.97


def test_registered_columns(spark, sf0001):
    got = near_vectors.group_vectors(spark, sf0001)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").limit(300).collect()
    want = {r[0]: r[1:] for r in all_pairs(*map(list, zip(*rows)))}
    found = {r["vec_id"]: r for r in got.collect()}
    assert len(found) >= len(rows)
    assert all(found[k]["n_links"] >= n and found[k]["component_id"] <= c for k, (n, c) in want.items())
