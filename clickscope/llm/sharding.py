"""Balanced sharding on a consistent-hash ring.

Every shard owns many virtual nodes at hashed places of a ring, and a row belongs to the next node clockwise
from the hash of its key. Each node has a bounded load; rows beyond it continue clockwise to the next node with
room. All of this is decided on a table of one row per node, so the rows themselves are only counted, ranked and
looked up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import running_total, stored, unit_hash
from clickscope.operators.ranking import cut_in_order, running_totals
from clickscope.sources.tables import read_table

SHARDS = 40
VIRTUAL_NODES = 128
ROW_OVERHEAD = 16
RING = 2**63
CELL_BITS = 12


def ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The arcs of the ring in clockwise order: ``arc, shard, low, high`` with inclusive bounds.

    The stretch behind the last node belongs to the first one, so that node has two arcs.
    """
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).alias("shard"),
        unit_hash(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)).alias("high"),
    )
    first = nodes.agg(F.min_by("shard", "high").alias("shard"), F.lit(RING - 1).alias("high"))
    clockwise = Window.orderBy("high", "shard")
    return nodes.unionByName(first).select(
        (F.row_number().over(clockwise) - 1).alias("arc"), "shard",
        (F.coalesce(F.lag("high").over(clockwise), F.lit(-1)) + 1).alias("low"), "high",
    )


def bounded_loads(arcs: DataFrame, counts: DataFrame, rows: int, shards: int) -> DataFrame:
    """What each arc keeps, passes on and takes over.

    A shard's load is an equal share of all rows, divided over its arcs by their length. ``own`` rows stay,
    ``over`` rows go on clockwise and ``free`` places wait for rows from behind. Both are numbered from the one
    point of the ring that no row has to pass, so the k-th row passed on takes the k-th free place.
    """
    by_shard = Window.partitionBy("shard")
    so_far = by_shard.orderBy("arc")
    length = F.col("high").cast("double") - F.col("low").cast("double") + 1
    quota = F.lit(rows // shards) + (F.col("shard") < rows % shards).cast("long")
    share = F.sum(length).over(so_far) / F.sum(length).over(by_shard)
    last = F.row_number().over(by_shard.orderBy(F.col("arc").desc())) == 1
    ends = F.when(last, quota).otherwise(F.least(quota, F.round(quota * share).cast("long")))
    turn = Window.orderBy("arc")
    loads = (
        arcs.join(counts, "arc", "left").na.fill(0, ["rows"])
        .withColumn("end", ends)
        .withColumn("base", F.coalesce(F.lag("end").over(so_far), F.lit(0)))
        .withColumn("own", F.least("rows", F.col("end") - F.col("base")))
        .withColumn("over", F.col("rows") - F.col("own"))
        .withColumn("free", F.col("end") - F.col("base") - F.col("own"))
        .withColumn("start_rank", F.sum("rows").over(turn) - F.col("rows"))
        .withColumn("waiting", F.sum(F.col("over") - F.col("free")).over(turn))
    )
    everything = Window.partitionBy()
    lowest = F.min(F.struct("waiting", "arc")).over(everything)["arc"]
    from_lowest = Window.orderBy(F.col("arc") <= F.col("lowest"), "arc").rowsBetween(Window.unboundedPreceding, -1)
    return (
        loads.withColumn("lowest", lowest)
        .withColumn("over_before", F.coalesce(F.sum("over").over(from_lowest), F.lit(0)))
        .withColumn("free_before", F.coalesce(F.sum("free").over(from_lowest), F.lit(0)))
        .drop("lowest", "waiting", "end")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    Shards hold equal numbers of rows, at most one apart; ``slot`` numbers the rows of a shard from 0 without
    gaps. Size is the UTF-8 length of the text plus a fixed overhead; a null text counts as empty. Repeated rows
    are placed like any others. Of the other columns of ``docs`` those named in ``keep`` are added. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    keys = stored(docs.select(
        docs["doc_id"].alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        unit_hash(F.lit("row"), docs["doc_id"]).alias("place"), *keep,
    ), "shard_keys")
    arcs = stored(ring(spark, shards, virtual_nodes), "shard_ring")
    cell = 2 ** (63 - CELL_BITS)
    # At most shards * virtual_nodes + 2^CELL_BITS rows, whatever the data.
    cells = arcs.select("arc", "low", "high", F.explode(F.sequence(
        F.shiftright("low", 63 - CELL_BITS), F.shiftright("high", 63 - CELL_BITS))).alias("cell"))
    placed = keys.withColumn("cell", F.floor(F.shiftright("place", 63 - CELL_BITS))).join(
        F.broadcast(cells), "cell").where("place between low and high").drop("cell", "low", "high")
    rows = keys.count()
    loads = stored(bounded_loads(arcs, placed.groupBy("arc").agg(F.count("*").alias("rows")), rows, shards),
                   "shard_loads")
    passed_on = loads.agg(F.sum("over")).first()[0] or 0
    width = max(1, passed_on // (shards * virtual_nodes))
    ranked = running_total(placed.withColumn("one", F.lit(1).cast("long")), "one", "place",
                           ["doc_id", "text_crc32", "size"], [], "rank")
    rank = F.col("rank") - F.col("start_rank")
    at_home = ranked.join(F.broadcast(loads), "arc").select(
        "doc_id", "size", "text_crc32", *keep,
        F.when(rank < F.col("own"), F.struct("shard", (F.col("base") + rank).alias("slot"))).alias("home"),
        (F.col("over_before") + rank - F.col("own")).alias("turn"),
    ).withColumn("step", F.when(F.col("home").isNull(), F.floor(F.col("turn") / width)))
    # One row per node and stretch of free places: again bounded by the number of nodes.
    room = loads.where("free > 0").select(
        F.col("shard").alias("to_shard"), "free_before", (F.col("free_before") + F.col("free")).alias("free_end"),
        (F.col("base") + F.col("own")).alias("first_slot"),
        F.explode(F.sequence(F.floor(F.col("free_before") / width),
                             F.floor((F.col("free_before") + F.col("free") - 1) / width))).alias("step"))
    inside = (at_home["step"] == room["step"]) & (at_home["turn"] >= room["free_before"]) & (
        at_home["turn"] < room["free_end"])
    return at_home.join(F.broadcast(room), inside, "left").select(
        "doc_id", "size", "text_crc32",
        F.coalesce("home.shard", "to_shard").cast("int").alias("shard"),
        F.coalesce("home.slot", F.col("first_slot") + F.col("turn") - F.col("free_before")).alias("slot"), *keep,
    )


def write_order(docs: DataFrame) -> DataFrame:
    """Adds ``file_`` and ``row_``, the place of each row in the files that ``docs`` is read from.

    Other rows are stored first, in the order they have.
    """
    try:
        return docs.select("*", F.col("_metadata.file_name").alias("file_"), F.col("_metadata.row_index").alias("row_"))
    except AnalysisException:
        return write_order(stored(docs, "rows_in_order"))


def shard_in_order(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents, all columns, with ``shard`` and ``slot``; each shard keeps the order of the table.

    Columns that already have these names are replaced. A shard's rows come together, sorted by slot.
    """
    # Names of later files sort behind those of earlier ones, or are longer.
    order = [F.length("file_"), F.col("file_"), F.col("row_")]
    rows = write_order(docs.drop("shard", "slot"))
    assigned = assign_shards(rows, shards, keep=("file_", "row_")).select("shard", "file_", "row_")
    ranged = cut_in_order(assigned, order, "shard_order", "part")
    slots = running_totals(ranged, ["shard"], "part", order, {"slot": F.lit(1)}).select(
        "file_", "row_", "shard", (F.col("slot") - 1).alias("slot"))
    return rows.join(slots, ["file_", "row_"]).drop("file_", "row_").repartitionByRange(
        "shard", "slot").sortWithinPartitions("shard", "slot")


def shard_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    return with_law(assign_shards(read_table(spark, table_dir, "documents")))


def with_law(assigned: DataFrame) -> DataFrame:
    """Names the law that the assignment keeps; where rows go with one more shard depends on all of them."""
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
