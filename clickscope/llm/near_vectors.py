"""Find near-duplicate embeddings by lattice hashing.

Each vector is projected at random onto pairs of eight-dimensional spaces, and each projection is rounded to the nearest
point of the E8 lattice. The two points name a cell. Vectors that point almost the same way often share a cell, and if
not, their cells are neighbours. So every vector has a home cell in each of several tables and also looks into the
nearest neighbouring cells. Pairs that meet in a cell are first compared by short sketches, so that only vectors with a
likely partner travel, and then by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clickscope.llm.common import stored
from clickscope.llm.graph import components
from clickscope.llm.hashing import mixed
from clickscope.sources.tables import read_table

COSINE = 0.9
TABLES = 12
# Lattice points per cell name, neighbouring cells looked into, and the size of a lattice step.
POINTS, PROBES, STEP = 2, 2, 2.5
SKETCH_BITS = 256
# Standard deviations by which the sketches of a linked pair may differ more than expected.
SLACK = 6
# Cells with more members are compared in blocks of about this many.
BLOCK = 1_000
SEED = 11


def shortest_vectors() -> np.ndarray:
    """The 240 lattice points nearest to 0: two ones of any sign, or eight halves with an even number of minus signs."""
    pairs = [[(i, s), (j, t)] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, places in zip(whole, pairs):
        for place, value in places:
            row[place] = value
    halves = np.array([h for h in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in h) % 2 == 0])
    return np.concatenate((whole, halves))


SHORTEST = shortest_vectors()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    found = np.rint(points)
    odd = np.flatnonzero(found.sum(1) % 2)
    off = points[odd] - found[odd]
    worst = np.abs(off).argmax(1)
    found[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1.0, -1.0)
    return found


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: either whole coordinates with an even sum, or those moved by one half."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(1) < ((points - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def _named(points: np.ndarray) -> np.ndarray:
    """A 64-bit name of each lattice point."""
    name = np.zeros(points.shape[:-1], np.uint64)
    for k in range(8):
        name = mixed(name * np.uint64(3) + (2 * points[..., k]).astype(np.int64).view(np.uint64))
    return name


class Lattice:
    """Fixed random projections for vectors of one length."""

    def __init__(self, dimensions: int):
        rng = np.random.default_rng((SEED, dimensions))
        self.cells = rng.standard_normal((TABLES, POINTS, dimensions, 8)) / STEP
        self.planes = rng.standard_normal((dimensions, SKETCH_BITS))
        self.dimensions = dimensions

    def sketch(self, unit: np.ndarray) -> np.ndarray:
        """On which side of each random plane a vector lies."""
        return np.packbits(unit @ self.planes > 0, axis=1)

    def place(self, unit: np.ndarray) -> np.ndarray:
        """For each vector and table the home cell and then the ``PROBES`` nearest other cells."""
        rows = np.arange(len(unit))[:, None]
        result = np.empty((len(unit), TABLES, 1 + PROBES), np.uint64)
        for table, parts in enumerate(self.cells):
            names = np.full((len(unit), 1), mixed(np.array([table * 4096 + self.dimensions], np.uint64))[0])
            farther = np.zeros((len(unit), 1))
            for part in parts:
                point = unit @ part
                home = nearest_lattice_points(point)
                # By how much each neighbour is farther away than the nearest point.
                more = 2 - 2 * (point - home) @ SHORTEST.T
                near = np.argpartition(more, PROBES, axis=1)[:, :PROBES]
                choice = np.concatenate((home[:, None], home[:, None] + SHORTEST[near]), axis=1)
                more = np.concatenate((np.zeros((len(unit), 1)), more[rows, near]), axis=1)
                farther = (farther[:, :, None] + more[:, None]).reshape(len(unit), -1)
                names = mixed(names[:, :, None] * np.uint64(5) + _named(choice)[:, None]).reshape(len(unit), -1)
            # Home comes first, as nothing is nearer.
            best = np.concatenate((np.zeros((len(unit), 1), np.int64), 1 + np.argsort(farther[:, 1:], axis=1)[:, :PROBES]), axis=1)
            result[:, table] = names[rows, best]
        return result


def unit_rows(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _place(distinct: DataFrame) -> DataFrame:
    """Adds ``sketch`` and ``cells`` to the distinct vectors: for each table the home cell and its probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices: dict[int, Lattice] = {}
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                lattice = lattices.setdefault(size, Lattice(size))
                unit = unit_rows(part.column("vector"), size)
                cells = lattice.place(unit).reshape(len(unit), -1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([s.tobytes() for s in lattice.sketch(unit)], pa.binary()),
                     pa.array(list(cells), pa.list_(pa.int64()))],
                    [*part.schema.names, "sketch", "cells"])

    return distinct.mapInArrow(run, distinct.select("*").schema.add("sketch", "binary").add("cells", ArrayType(LongType())))


def _in_groups(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], fields: str) -> DataFrame:
    """Calls ``compare`` with whole groups of rows equal in ``cell, low, high``, and where each group begins.

    A task reads its groups one after another and holds only about one batch of them. A group is never larger than
    two blocks.
    """
    keys = ["cell", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            starts = group_starts(held)
            if len(starts) > 1:
                yield from compare(held.slice(0, starts[-1]).combine_chunks(), starts)
                held = held.slice(starts[-1])
        if held is not None and held.num_rows:
            yield from compare(held.combine_chunks(), np.append(group_starts(held), held.num_rows))

    def group_starts(table: pa.Table) -> np.ndarray:
        names = [table[k].to_numpy() for k in keys]
        new = np.any([n[1:] != n[:-1] for n in names], axis=0)
        return np.concatenate(([0], np.flatnonzero(new) + 1))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, fields)


def _blocks(entries: DataFrame) -> DataFrame:
    """Entries of cells where someone is at home and not alone, dealt into pairs of blocks ``low, high``.

    A cell of n entries is cut into n / ``BLOCK`` blocks. Each of its entries goes to every pair of blocks that has its
    own, so any two entries meet in one group and no group outgrows a task.
    """
    sizes = entries.groupBy("cell").agg(F.count("*").alias("entries"), F.max("home").alias("lived_in")).where(
        "entries > 1 and lived_in").select("cell", F.ceil(F.col("entries") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return entries.join(sizes, "cell").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def most_apart(cosine: float) -> int:
    """Sketch bits in which a pair with at least this cosine differs, but for very rare cases."""
    share = np.arccos(cosine) / np.pi
    return int(SKETCH_BITS * share + SLACK * np.sqrt(SKETCH_BITS * share * (1 - share)))


def _pairs(table: pa.Table, starts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Each group of two rows or more, and which of its rows are to be compared.

    One row of a pair is at home in the cell. In a group of two different blocks, rows of one block have met elsewhere.
    """
    home, block, low, high = (table[c].to_numpy() for c in ("home", "block", "low", "high"))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
        if end - start > 1:
            group = slice(start, end)
            pairs = home[group, None] | home[group]
            if low[start] != high[start]:
                pairs &= block[group, None] != block[group]
            yield group, np.triu(pairs, 1)


def _with_partner(entries: DataFrame, cosine: float) -> DataFrame:
    """The entries whose sketch is close to another one's in the same group."""
    limit = most_apart(cosine)

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        close = np.zeros(table.num_rows, bool)
        for group, pairs in _pairs(table, starts):
            apart = np.zeros(pairs.shape, np.int16)
            for column in sketches[group].T:
                apart += np.bitwise_count(column[:, None] ^ column)
            near = pairs & (apart <= limit)
            close[group] = near.any(0) | near.any(1)
        yield from table.select(["cell", "low", "high", "node", "home", "block"]).filter(pa.array(close)).to_batches()

    return _in_groups(entries, compare, "cell long, low long, high long, node long, home boolean, block long")


def _first_meeting(cells: np.ndarray, one: np.ndarray, other: np.ndarray, here: np.ndarray) -> np.ndarray:
    """Whether each pair of rows meets in no cell before ``here``, so that it counts only once."""
    first = np.ones(len(one), bool)
    left = np.arange(len(one))
    for table in range(TABLES):
        a, b = cells[one[left], table], cells[other[left], table]
        # A pair may meet in the home of either; the home of the first row comes first.
        at_a = (b == a[:, :1]).any(1)
        at_b = (a == b[:, :1]).any(1)
        place = np.where(at_a, a[:, 0], b[:, 0])
        met = at_a | at_b
        first[left[met]] = place[met] == here[left[met]]
        left = left[~met]
    return first


def _linked(entries: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Per group and vector: ``node, links`` (rows with a linked vector) and ``lowest``, the smallest node it hangs on to."""
    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        node, here, copies = (table[c].to_numpy() for c in ("node", "cell", "copies"))
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES, 1 + PROBES)
        links, lowest = np.zeros(table.num_rows, np.int64), np.arange(table.num_rows)
        for group, pairs in _pairs(table, starts):
            start = group.start
            # Cell names hold the length, so all vectors of a group have the same.
            unit = unit_rows(table["vector"].slice(start, len(pairs)).combine_chunks(), len(table["vector"][start]))
            one, other = np.nonzero(pairs & (unit @ unit.T >= cosine))
            # In order of their nodes, so that every group judges a pair alike.
            swap = node[start + one] > node[start + other]
            one, other = np.where(swap, other, one) + start, np.where(swap, one, other) + start
            new = _first_meeting(cells, one, other, here[one])
            one, other = one[new], other[new]
            np.add.at(links, one, copies[other])
            np.add.at(links, other, copies[one])
            while len(one):
                low = np.minimum(lowest[one], lowest[other])
                if (lowest[one] == low).all() and (lowest[other] == low).all():
                    break
                np.minimum.at(lowest, one, low)
                np.minimum.at(lowest, other, low)
        found = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[found]), pa.array(links[found]), pa.array(node[lowest[found]])], ["node", "links", "lowest"])

    joined = entries.join(vectors.select("node", "copies", "vector", "cells"), "node")
    return _in_groups(joined, compare, "node long, links long, lowest long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id``.

    Two rows (columns ``vec_id, embedding``) are linked when the cosine of their vectors is at least ``cosine``. Equal
    vectors are always found. Of other pairs just at 0.9 over 99% are found, of those at 0.95 nearly all; nothing below
    the limit is ever linked. ``component_id`` is the smallest ``vec_id`` that links lead to.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite number, are linked with nothing, and neither
    are vectors of different lengths. Rows are told apart by their place in the table, so rows that repeat a ``vec_id``
    count as vectors of their own. Other columns are ignored.
    """
    number = F.monotonically_increasing_id()
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select(
        vectors["vec_id"].alias("vec_id"), vectors["embedding"].alias("vector")).select(
        number.alias("row"), "vec_id", "vector", usable.alias("usable"), F.xxhash64("vector").alias("name_a"),
        F.xxhash64(F.lit(SEED), "vector").alias("name_b")), "vectors")
    name = ["name_a", "name_b"]
    classes = rows.where("usable").groupBy(*name).agg(F.count("*").alias("copies"), F.min("row").alias("node"),
                                                      F.min("vec_id").alias("lowest_id"), F.any_value("vector").alias("vector"))
    classes = stored(_place(classes), "distinct_vectors")
    # In each table the home cell comes first.
    entries = classes.select("node", "sketch", F.posexplode("cells").alias("place", "cell")).select(
        "cell", "node", "sketch", (F.col("place") % (1 + PROBES) == 0).alias("home"))
    close = stored(_with_partner(_blocks(entries), cosine), "vector_partners")
    found = stored(_linked(close, classes, cosine), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    placed = classes.select("node", *name, "copies", "lowest_id").join(links, "node", "left").join(groups, "node", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "node")), "placed_vectors")
    ids = placed.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    placed = placed.join(ids, "component").select(
        *[F.col(n).alias(f"of_{n}") for n in name], "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    same = (rows["name_a"] == placed["of_name_a"]) & (rows["name_b"] == placed["of_name_b"]) & rows["usable"]
    return rows.join(placed, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def group_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of near duplicates of every embedding; the first of each group is kept."""
    return near_vectors(read_table(spark, table_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
