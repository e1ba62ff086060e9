"""Approximate nearest neighbours in forests of sorted hash strings.

A tree turns a vector into a long string of bits, one per random hyperplane, and
is the sorted array of its rows' strings. Near vectors tend to share long
prefixes. A query descends to the longest prefix it shares with any row, then
ascends bit by bit, in all trees at once, while they offer too few candidates.
Candidates are scored exactly.

Rows are dealt into slices of bounded size, each with a forest of its own that
every query visits. So a neighbour is found with the same probability however
many rows there are, and no group of like vectors can fill one task. There are
two visits. The first looks at few candidates a slice. How likely two vectors
share a prefix follows from their angle, so the last neighbour found then tells
how far the second visit has to ascend to miss few nearer ones: hardly at all
where near neighbours exist, far where all vectors are about equally distant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.staging import stage

BITS = 32
NEIGHBOURS = "query_id long, vec_id long, score double"
FOUND = "query_id long, rank int, vec_id long, score double"


class Forest:
    """Sorted hash strings of some rows, one array per tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.units = (vectors / self.norms[:, None]).astype(np.float32)
        self.copies = int(np.unique(ids, return_counts=True)[1].max())  # rows that share one id
        self.planes = [np.random.default_rng(tree).normal(size=(vectors.shape[1], BITS)) for tree in range(trees)]
        strings = self.hash(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Each tree's string of each vector, as an integer."""
        return np.stack([(vectors @ planes > 0) @ (np.int64(1) << np.arange(BITS - 1, -1, -1)) for planes in self.planes])

    def alike(self, strings: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query the range of rows whose strings equal the query's but for the last ``dropped`` bits."""
        first = strings >> dropped
        return tuple(np.stack([np.searchsorted(*pair) for pair in zip(self.strings, bound << dropped, strict=True)])
                     for bound in (first, first + 1))

    def ascend(self, strings: np.ndarray, candidates: int) -> np.ndarray:
        """How many bits each query drops until all trees together offer ``candidates`` rows."""
        low, high = np.zeros(strings.shape[1], np.int64), np.full(strings.shape[1], BITS)
        while (searching := low < high).any():
            middle = (low + high) // 2
            start, stop = self.alike(strings, middle)
            enough = (stop - start).sum(axis=0) >= candidates
            high = np.where(searching & enough, middle, high)
            low = np.where(searching & ~enough, middle + 1, low)
        return high

    def nearest(self, query: int, vector: np.ndarray, start: np.ndarray, stop: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """The ``k`` best scored of the rows in the trees' ranges, without the query itself."""
        offered = np.zeros(len(self.ids), bool)
        for order, a, b in zip(self.order, start, stop, strict=True):
            offered[order[a:b]] = True
        offered[self.ids == query] = False
        rows = np.flatnonzero(offered)
        if not len(rows):
            return []
        norm = np.sqrt(np.einsum("i,i->", vector, vector))
        # Single precision leaves a few rows, more than its error could hide; they are scored again in double precision.
        rough = self.units[rows] @ (vector / norm).astype(np.float32)
        last = min(k * self.copies, len(rows))
        rows = rows[rough >= np.partition(rough, -last)[-last] - 1e-6 * len(vector)]
        score = np.einsum("ij,j->i", self.vectors[rows], vector) / (self.norms[rows] * norm)
        best: dict[int, float] = {}
        for i in np.lexsort((self.ids[rows], -score)):
            best.setdefault(int(self.ids[rows[i]]), float(score[i]))
            if len(best) == k:
                break
        return [(query, row, value) for row, value in best.items()]


def bits_needed(score: np.ndarray, trees: int, missed: float) -> np.ndarray:
    """The longest prefix that a vector of this cosine shares with the query in some tree, but for a chance of ``missed``."""
    same_bit = 1 - np.arccos(np.clip(score, -1, 1)) / np.pi
    with np.errstate(divide="ignore"):
        return np.clip(np.log(1 - missed ** (1 / trees)) / np.minimum(np.log(same_bit), -1e-9), 0, BITS).astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 64, candidates: int = 1024,
            part_rows: int = 32768, missed: float = 0.05) -> DataFrame:
    """The ``k`` nearest other rows of every query row in ``vectors`` (vec_id, embedding), by cosine.

    A forest of ``trees`` trees covers ``part_rows`` rows. On its first visit a
    query ascends until the trees offer ``candidates`` rows together (one that
    several trees offer counts for each). On the second it ascends until a vector
    as near as the last of the ``k`` found so far would be missed with a
    probability of at most ``missed``; nearer ones are missed less often. Returns
    query_id, rank, vec_id and score, nearest first, ties to the smaller vec_id.
    Rows without an id and vectors that are null, empty, zero, of another length
    than most, or hold null or non-finite numbers take no part. Of repeated rows
    with one id, the nearest counts. Queries without any other row give no rows.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = stage(usable.groupBy("vec_id", "embedding").agg(F.max("is_query").alias("is_query")), "neighbours")
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("count"), F.count_if("is_query").alias("asked")).orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], FOUND)
    usable = usable.where(F.size("embedding") == sizes["size"])

    # Every slice of the rows meets every slice of the queries.
    row_slices, query_slices = (max(1, -(-sizes[n] // part_rows)) for n in ("count", "asked"))
    group = ["row_slice", "query_slice"]

    def own(slices: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(slices))

    def every(slices: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))

    rows = usable.select(F.col("vec_id").alias("listed_id"), F.col("embedding").alias("listed"), own(row_slices).alias("row_slice"), every(query_slices).alias("query_slice"))

    def visit(queries: DataFrame) -> DataFrame:
        def search(asked: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
            found: list[tuple[int, int, float]] = []
            if len(asked) and len(listed):
                forest = Forest(listed["listed_id"].to_numpy(), np.stack(listed["listed"]).astype(float), trees)
                matrix = np.stack(asked["embedding"]).astype(float)
                strings = forest.hash(matrix)
                reach = asked["score"].to_numpy(float)
                dropped = forest.ascend(strings, candidates) if np.isnan(reach).all() else BITS - bits_needed(reach, trees, missed)
                start, stop = forest.alike(strings, dropped)
                for i, query in enumerate(asked["vec_id"].tolist()):
                    found += forest.nearest(query, matrix[i], start[:, i], stop[:, i], k)
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

        asked = queries.select("vec_id", "embedding", "score", own(query_slices).alias("query_slice"), every(row_slices).alias("row_slice"))
        found = asked.groupBy(group).cogroup(rows.groupBy(group)).applyInPandas(search, NEIGHBOURS)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k)

    queries = usable.where("is_query")
    first = visit(queries.withColumn("score", F.lit(None).cast("double")))
    # Where fewer than k rows were found, everything is looked at.
    reach = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    return visit(queries.join(reach, "vec_id", "left").fillna(-1.0, ["score"])).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one in ``folder``."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
