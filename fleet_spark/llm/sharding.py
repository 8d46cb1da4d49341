"""Placing documents in shards with a weighted hash tree of regions, racks and shards.

From the root down, every child of a node draws a number from the document's key, the
child's own name and its weight, and the lowest draw wins: -ln(u) / weight makes each child
win in proportion to its weight. Draws of one child don't depend on the others, so a changed
weight moves documents only into or out of the subtrees whose weights changed. New capacity
joins as a region of its own: then no other weight changes and the only documents that move
are those that the new shard wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_spark.llm.rows import packed
from fleet_spark.operators.ranking import materialize

# regions -> racks -> (shard number, weight)
Tree = tuple[tuple[tuple[tuple[int, float], ...], ...], ...]


def even_tree(shards: int = 16, per_rack: int = 4, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1 in racks of ``per_rack`` and regions of ``racks`` racks."""
    one_rack = [tuple((s, 1.0) for s in range(a, min(a + per_rack, shards))) for a in range(0, shards, per_rack)]
    return tuple(tuple(one_rack[a : a + racks]) for a in range(0, len(one_rack), racks))


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    new = 1 + max(shard for region in tree for rack in region for shard, _ in rack)
    return (*tree, ((((new, weight)),),))


def _weight(node) -> float:
    return float(node[1]) if isinstance(node[0], int) else sum(_weight(child) for child in node)


def _descend(key: Column, node, name: str) -> Column:
    if isinstance(node[0], int):
        return F.lit(node[0])
    if len(node) == 1:
        return _descend(key, node[0], f"{name}/0")
    draws = []
    for i, child in enumerate(node):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{name}/{i}"), key), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(u) / F.lit(_weight(child))).alias("draw"), F.lit(i).alias("i")))
    won = F.array_min(F.array(*draws))["i"]
    out = F.when(won == 0, _descend(key, node[0], f"{name}/0"))
    for i, child in enumerate(node[1:], 1):
        out = out.when(won == i, _descend(key, child, f"{name}/{i}"))
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key. Equal keys, null included, share a shard."""
    return _descend(F.coalesce(key.cast("string"), F.lit("")), tree, "root").cast("int")


def with_slots(df: DataFrame, shard: Column) -> DataFrame:
    """Rows as ``row`` with their ``shard`` and ``slot``: places 0, 1, 2 ... within the shard.

    The rows are written once with the partition that held them. Slots count within a partition's
    share of a shard and start after those of earlier partitions, so no task holds a whole shard.
    """
    held = materialize(packed(df, shard=shard, part=F.spark_partition_id(), at=F.monotonically_increasing_id()))
    counts = held.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return held.join(starts, ["shard", "part"]).select("row", "shard", (F.col("first") + place).cast("long").alias("slot"))


def shard_documents(df: DataFrame, key: str = "doc_id", tree: Tree | None = None) -> DataFrame:
    """The documents with the columns ``shard`` and ``slot``, which replace input columns of these names."""
    placed = with_slots(df, shard_of(F.col(key), tree or even_tree()))
    return placed.select(*[F.col(f"row.`{c}`") for c in df.columns if c not in ("shard", "slot")], "shard", "slot")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, and the shard it would have with one shard more.

    A document's size is its UTF-8 length plus 1 for the end mark; a null text counts as empty.
    """
    tree = even_tree(16)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    placed = with_slots(docs, shard_of(F.col("doc_id"), tree))
    return placed.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("key").alias("law"), "shard", "slot", "row.grown_shard"
    )
