"""A Merkle manifest of a dataset: proof that a row is unchanged, without reading the others.

Every row is a leaf. The leaves of a tree stand in order, and each run of three
neighbours is hashed into their parent until one node remains. The nodes are
stored in blocks, each an aligned subtree of some levels above its leaves;
the roots of the blocks are the leaves of the next blocks. Within a block the
nodes lie in van Emde Boas order: the tree is cut at half its height, the top
part comes first and the parts below follow, each cut in the same way. A path
from a leaf to the root then stays in few neighbouring stretches of bytes,
whatever the size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.llm.staging import stage
from adpulse.operators.ranking import number_rows

WIDTH = 3
HEIGHT = 7  # levels above the leaves of a block, which has up to 3**7 of them
BLOCK = "tree string, block long, n long, nodes binary, top string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and the value; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@lru_cache
def places(levels: int) -> list[np.ndarray]:
    """Where the nodes of a complete tree are stored: one array of places per level, the root's first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top, bottom = places(levels // 2), places(levels - levels // 2)
    before, size = sum(map(len, top)), sum(map(len, bottom))
    starts = before + size * np.arange(len(top[-1]) * WIDTH)
    return top + [(starts[:, None] + level).ravel() for level in bottom]


def height(n: int, block: int, levels: int) -> int:
    """Levels above the ``n`` leaves of a block: ``levels``, but a tree's single block ends where one node remains."""
    while block == 0 and levels and WIDTH**(levels - 1) >= n:
        levels -= 1
    return levels


def lay_out(levels: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Hash the leaves of one block up to its root and store all nodes in their places."""

    def block_of(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        level = [bytes.fromhex(d) for d in rows.sort_by("position")["digest"].to_pylist()]
        stored = places(height(len(level), block, levels) + 1)
        nodes = np.zeros((sum(map(len, stored)), 32), np.uint8)
        for at in reversed(stored):
            nodes[at[:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, 32)
            top = level[0].hex()
            level = [sha256(b"".join(level[i:i + WIDTH]).hex().encode()).digest() for i in range(0, len(level), WIDTH)]
        return pa.table({"tree": [tree], "block": [block], "n": [rows.num_rows], "nodes": [nodes.tobytes()], "top": [top]})

    return block_of


def siblings(nodes: bytes, n: int, levels: int, leaves: np.ndarray) -> tuple[list[list[str]], list[list[str]]]:
    """For each of the ``leaves`` of a block with ``levels`` above them, the digests left and right of its path, level by level upwards."""
    digests = nodes.hex()
    before, after = [[] for _ in leaves], [[] for _ in leaves]
    for at in reversed(places(levels + 1)[1:]):
        stored = [digests[64 * p:64 * p + 64] for p in at[:n].tolist()]
        for i, leaf in enumerate(leaves.tolist()):
            first = leaf - leaf % WIDTH
            before[i].append("".join(stored[first:leaf]))
            after[i].append("".join(stored[leaf + 1:first + WIDTH]))
        leaves, n = leaves // WIDTH, -(-n // WIDTH)
    return before, after


def build(leaves: DataFrame, levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """Store the blocks of all trees in ``leaves`` (tree, position from 0, digest; more columns may follow).

    Returns the leaves and blocks of each level of blocks, the lowest first. The
    last level has one block per tree, whose ``top`` is the tree's root.
    """
    built = []
    while True:
        leaves = leaves.withColumn("block", F.floor(F.col("position") / WIDTH**levels))
        blocks = stage(leaves.select("tree", "block", "position", "digest").groupBy("tree", "block").applyInArrow(lay_out(levels), BLOCK), "manifest")
        built.append((leaves, blocks))
        if blocks.where("block > 0").isEmpty():
            return built
        leaves = blocks.select("tree", F.col("block").alias("position"), F.col("top").alias("digest"))


def retrieve(columns: list[str], shared: list[str], levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add to each leaf of a block its siblings there, followed by those of the block's root, and the ``shared`` values."""

    def add(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        if not blocks.num_rows:
            raise ValueError("leaves without their block")
        block = blocks.to_pylist()[0]
        before, after = siblings(block["nodes"], block["n"], height(block["n"], block["block"], levels),
                                  leaves["position"].to_numpy() % WIDTH**levels)
        found = leaves.select(columns)
        for name in shared:
            found = found.append_column(name, pa.array([block[name]] * len(before), pa.string()))
        return (found.append_column("before", pa.array([b + block["before"] for b in before], pa.list_(pa.string())))
                .append_column("after", pa.array([a + block["after"] for a in after], pa.list_(pa.string()))))

    return add


def proofs(built: list[tuple[DataFrame, DataFrame]], above: DataFrame, levels: int) -> DataFrame:
    """The lowest leaves with the siblings on their way up.

    ``above`` (tree, before, after) holds the siblings that follow each tree's
    root, so that a tree can itself be a leaf of a larger one. Its other columns,
    all text, are passed on to the tree's leaves.
    """
    shared = [c for c in above.columns if c not in ("tree", "before", "after")]
    known = above.withColumn("block", F.lit(0).cast("long"))
    for i, (leaves, blocks) in reversed(list(enumerate(built))):
        columns = [c for c in leaves.columns if c != "block"]
        fields = [leaves.schema[c] for c in columns] + [above.schema[c] for c in (*shared, "before", "after")]
        blocks = blocks.join(known.select("tree", "block", *shared, "before", "after"), ["tree", "block"])
        found = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
            retrieve(columns, shared, levels), StructType(fields))
        known = found.withColumn("block", F.col("position")) if i else found
    return known


def fold(digest: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), digest,
                       lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def prove(rows: DataFrame, tree: str = "source", order: str = "doc_id", digest: str = "digest", levels: int = HEIGHT) -> DataFrame:
    """Build one tree per value of ``tree`` and one over their roots, and return each row's proof.

    Leaves are the digests of the rows (see :func:`row_digest`). They ascend by
    ``order``, null first and ties by digest; trees ascend bytewise, null first.
    Returns ``row``, the input row with all its columns, ``subroot``, ``root`` and
    the siblings ``before`` and ``after`` the path at each of its levels. Repeated
    rows are leaves of their own, and a table without rows gives none. ``levels``
    is the height of a stored block and does not change the result.
    """
    leaves = stage(rows.select(F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit("")).alias("tree"), F.col(order).alias("place"),
                               F.col(digest).alias("digest"), F.struct("*").alias("row")), "manifest")
    trees = build(numbered(leaves, F.col("place").asc_nulls_first(), F.col("digest")), levels)
    roots = trees[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest"))
    upper = build(numbered(roots, F.col("member")), levels)
    end = F.array().cast("array<string>")
    root = upper[-1][1].select("tree", F.col("top").alias("root"), end.alias("before"), end.alias("after"))
    above = proofs(upper, root, levels).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", "before", "after")
    return proofs(trees, stage(above, "manifest"), levels).select("row", "subroot", "root", "before", "after")


def numbered(leaves: DataFrame, *order: Column) -> DataFrame:
    """Positions from 0 within each tree."""
    return number_rows(leaves, ["tree"], list(order), "position").withColumn("position", F.col("position") - 1)
