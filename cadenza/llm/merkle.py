"""Merkle trees over large datasets: a manifest of digests, and proofs that single rows are unchanged.

Rows are the leaves of one tree per group, whose roots are the leaves of a last tree. Each tree is stored
in blocks, aligned subtrees of ``BLOCK_LEVELS`` levels in van Emde Boas order: the upper half of a
subtree lies before the lower halves, each in the same order. Addresses follow from
arithmetic alone. The roots of all blocks are the leaves of the next stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.batches import prepare, saved, sized
from cadenza.operators.ranking import row_number_within

FANOUT = 8
BLOCK_LEVELS = 4
HEX = 64  # characters of a digest
PATH = "array<struct<left:string,right:string>>"  # from a node upwards: the digests on both sides of it
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row's values, each with its length before it, so that no two rows look alike; null is '-'."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@lru_cache
def addresses(layers: int) -> list[np.ndarray]:
    """Where each node of a complete tree is stored: one array per layer, from the root down."""
    if layers == 1:
        return [np.zeros(1, np.int64)]
    top = layers // 2
    size = lambda n: (FANOUT ** n - 1) // (FANOUT - 1)
    starts = size(top) + size(layers - top) * np.arange(FANOUT ** top)
    return addresses(top) + [(starts[:, None] + part).ravel() for part in addresses(layers - top)]


def levels_above(leaves: int, most: int) -> int:
    """How often nodes are joined until one is left, up to ``most`` times."""
    return next(level for level in range(most + 1) if level == most or FANOUT ** level >= leaves)


def store(leaves: list[str], levels: int) -> tuple[str, bytes]:
    """The root of a block and all its digests at their addresses. A block that isn't full has gaps."""
    where = addresses(levels + 1)
    tree = np.zeros((sum(map(len, where)), HEX // 2), np.uint8)
    row = leaves
    for layer in reversed(where):
        tree[layer[:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, HEX // 2)
        if len(layer) > 1:
            row = [digest("".join(row[i:i + FANOUT])) for i in range(0, len(row), FANOUT)]
    return row[0], tree.tobytes()


class Block:
    """A stored block, for finding what lies beside the way from each leaf to the top of the whole tree."""

    def __init__(self, tree: bytes, leaves: int, levels: int, above: list[dict[str, str]]) -> None:
        text = tree.hex()
        self.runs = []  # per level, the joined digests of the nodes below each parent
        for layer in reversed(addresses(levels + 1)[1:]):
            nodes = [text[HEX * a:HEX * a + HEX] for a in layer[:leaves].tolist()]
            self.runs.append(["".join(nodes[i:i + FANOUT]) for i in range(0, leaves, FANOUT)])
            leaves = -(-leaves // FANOUT)
        self.above = [(step["left"], step["right"]) for step in above]

    def path(self, leaf: int) -> list[tuple[str, str]]:
        steps = []
        for runs in self.runs:
            leaf, at = divmod(leaf, FANOUT)
            steps.append((runs[leaf][:HEX * at], runs[leaf][HEX * at + HEX:]))
        return steps + self.above


def plant(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Build a tree over the ``place`` order (from 0) of each ``tree``'s ``leaf`` digests; ``count`` is their number.

    Returns the stages, each a table of blocks, and the ``root`` of every ``tree``. A task holds one block at a time.
    """
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        count = rows["count"][0].as_py()
        levels = levels_above(count, block_levels)
        root, tree = store(rows["leaf"].to_pylist(), levels)
        return pa.table([[key[0].as_py()], [key[1].as_py()], [count], [rows.num_rows], [levels], [root], [tree]], build_schema)

    build_schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("count", pa.int64()), ("leaves", pa.int32()),
                              ("levels", pa.int32()), ("root", pa.string()), ("nodes", pa.binary())])
    stages, size = [], FANOUT ** block_levels
    while True:
        parts = nodes.select("tree", F.floor(F.col("place") / size).alias("block"), "place", "count", "leaf")
        blocks = saved(parts.groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, count long, leaves int, levels int, root string, nodes binary"))
        stages.append(blocks)
        if not blocks.where(F.col("count") > size).limit(1).count():
            return stages, blocks.select("tree", "root")
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("count") / size).alias("count"),
                              F.col("root").alias("leaf"))


def leaf_paths(blocks: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``tree``, ``place`` and the path upwards of every leaf of ``blocks``, which know their own path ``above``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = Block(row["nodes"], row["leaves"], row["levels"], row["above"])
            paths = [[{"left": a, "right": b} for a, b in block.path(i)] for i in range(row["leaves"])]
            places = row["block"] * FANOUT ** block_levels + np.arange(len(paths))
            yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(paths)), pa.array(places), pa.array(paths, PATH_TYPE)],
                                             ["tree", "place", "above"])

    return blocks.mapInArrow(run, f"tree string, place long, above {PATH}")


def descend(stages: list[DataFrame], above: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The lowest blocks with their paths ``above``, from those of each tree's root."""
    paths = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        known = blocks.join(paths.withColumnRenamed("place", "block"), ["tree", "block"])
        paths = leaf_paths(known, block_levels)
    return known


def prove(rows: DataFrame, group: str, order: str, leaf: Column, claimed: Column) -> DataFrame:
    """A Merkle tree over ``rows``, and for each row whether the digest ``claimed`` for it proves to be the stored one.

    The rows of each ``group``, by ``order`` and then digest, are the leaves of a tree of up to eight nodes per parent. The
    roots of the groups, null first and then in byte order, are the leaves of the last one. Nodes
    are joined until one is left, so a lone leaf is its own root. Returns ``order``, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (digest of all nodes beside the way up, level by level), ``folded_root`` (what ``claimed`` leads to with
    these nodes) and ``verified`` (it is the root). Rows with equal or null ids have leaves of their own; an empty table has no rows.

    A group's rows are numbered by range partitions and split into blocks of 4,096, so one may hold most of all rows.
    """
    prepare(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("id"), leaf.alias("leaf"), claimed.alias("claimed"))
    placed = row_number_within(leaves, ["tree"], ["id", "leaf"], "place").withColumn("place", F.col("place") - 1)
    counts = saved(placed.groupBy("tree").agg(F.count("*").alias("count")))
    placed = saved(placed.join(sized(counts, 10_000), "tree"))
    stages, subroots = plant(placed)

    groups = row_number_within(subroots.select(F.lit("").alias("all"), "tree", "root"), ["all"], ["tree"], "place")
    groups = saved(groups.select("tree", F.col("root").alias("leaf"), (F.col("place") - 1).alias("place")))
    top, roots = plant(groups.select(F.lit("").alias("tree"), "place", F.lit(groups.count()).alias("count"), "leaf"))
    root = (roots.first() or {"root": ""})["root"]
    start = roots.select("tree", F.array().cast(PATH).alias("above"))
    above = leaf_paths(descend(top, start)).select("place", "above").join(groups.select("place", "tree", F.col("leaf").alias("subroot")), "place")
    above = saved(above.drop("place"))
    blocks = descend(stages, above.drop("subroot")).join(above.select("tree", "subroot"), "tree")
    schema = T.StructType([T.StructField(order, rows.schema[order].dataType), *T._parse_datatype_string(
        "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")])

    size = FANOUT ** BLOCK_LEVELS

    def check(own: pa.Table, stored: pa.Table) -> pa.Table:
        row = stored.to_pylist()[0]
        block = Block(row["nodes"], row["leaves"], row["levels"], row["above"])
        proofs, folded = [], []
        for place, node in zip(own["place"].to_pylist(), own["claimed"].to_pylist()):
            path = block.path(place % size)
            proofs.append(digest("".join(left + right for left, right in path)))
            for left, right in path:
                node = digest(left + node + right)
            folded.append(node)
        same = lambda value: [value] * own.num_rows
        return pa.table([own["id"], own["leaf"], same(row["subroot"]), same(root), proofs, folded, [f == root for f in folded]], schema.names)

    own = placed.select("tree", F.floor(F.col("place") / size).alias("block"), "place", "id", "leaf", "claimed")
    return own.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, schema)
