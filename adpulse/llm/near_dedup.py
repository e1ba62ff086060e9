"""Near-duplicate groups by an inverted join on MinHash coordinates.

Each distinct set of word shingles gets a signature of minima. A document is
posted under its (coordinate, value) pairs. Two documents that agree in at least
``matches`` of the coordinates must share one of the first pairs of each, if
pairs are ordered from rare to common; so the common pairs, whose lists are
long, are skipped. Documents that share a remaining pair meet around the
smallest of them. There their agreements are counted, and the full sets of those
with enough are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.staging import stage, text_bytes

COORDINATES = 64
MATCHES = 36  # of documents with a similarity of 0.8, one pair in about 300,000 agrees in fewer
BLOCK = 512
MARKS = 2**25
WORDS = 100_000
SETS = "doc_id long, text_key long, n_shingles long, set_key binary, signature array<int>"


class WordHashes(dict):
    """Hashes of the latest words; at most ``WORDS`` are kept, which takes about 15 MB of a Python worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``words``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    length = min(words, len(found))
    count = len(found) - length + 1
    mixed = each[:count]
    for i in range(1, length):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + each[i:i + count]
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of every coordinate's hash over the shingles."""
    keys = np.random.default_rng(7).integers(1, 2**32, (2, COORDINATES, 1), dtype=np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 16384):
        low = np.minimum(low, ((short[start:start + 16384] ^ keys[0]) * (keys[1] | np.uint32(1))).min(axis=1))
    return low.view(np.int32)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, key and signature of each document's shingle set; equal sets have equal keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in text_bytes(batch["text"]):
                found = shingles(text, words, hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                signatures.append(signature(found))
            if sizes:
                flat = pa.array(np.concatenate(signatures))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * COORDINATES, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                                                 names=["doc_id", "text_key", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(describe, SETS)


def meeting_points(sets: DataFrame) -> DataFrame:
    """Groups (center, doc_id) in which all documents that agree in ``MATCHES`` coordinates meet."""
    pair = ["coordinate", "value"]
    postings = sets.select("doc_id", F.posexplode("signature").alias(*pair))
    shared = postings.groupBy(pair).agg(F.count("*").alias("n")).where("n > 1")
    ordered = postings.join(shared, pair).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", *pair))).alias("pairs"))
    # Pairs that no other document has come first in the order, so they use up places.
    places = F.greatest(F.lit(0), F.size("pairs") - (MATCHES - 1))
    kept = stage(ordered.select("doc_id", F.explode(F.slice("pairs", F.lit(1), places)).alias("pair")).select("doc_id", "pair.*"), "near-dedup")
    centers = kept.groupBy(pair).agg(F.min("doc_id").alias("center"), F.count("*").alias("members")).where("members > 1")
    return kept.join(centers, pair).select("center", "doc_id").distinct()


def possible(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id is not in ``wanted``, told before any shuffle.

    Each wanted id marks one of ``MARKS`` bits, kept in words of 64, so that at
    most 8 MB are broadcast for any number of ids. An exact join must follow.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    marked = [F.shiftright(place, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("mark")]
    words = wanted.select(*marked).groupBy("word").agg(F.bit_or("mark").alias("marks"))
    hit = (marked[0] == words["word"]) & (marked[1].bitwiseAND(words["marks"]) != 0)
    return rows.join(F.broadcast(words), hit, "left_semi")


def agreeing(table: pa.Table) -> pa.Table:
    """The documents of a group that agree with another one in ``MATCHES`` coordinates."""
    flat = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    partners = np.zeros(len(flat), np.int64)
    for start in range(0, len(flat), 64):
        same = (flat[start:start + 64, None] == flat).sum(axis=2)
        partners[start:start + 64] = (same >= MATCHES).sum(axis=1)
    return table.drop_columns("signature").filter(pa.array(partners > 1))  # each agrees with itself


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``percent``, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    found, where, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(n > 1) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    common = n[where] > 1
    row, column = row[common], column[where[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        both += has @ has.T
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link the rows of ``docs`` (doc_id, text) whose shingle sets are similar and follow the links.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    id reachable, its own included), kept, and text_key (``xxhash64`` of the text,
    which tells rows that share an id apart). Texts without words are linked
    with nothing. Repeated rows count as copies that share an id; rows without
    an id are kept apart and have no component.
    """
    sets = stage(shingle_sets(docs, words), "near-dedup")
    classes = stage(sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")).where("doc_id is not null"), "near-dedup")
    groups = stage(meeting_points(classes), "near-dedup")
    # Large groups are compared block by block, each pair of blocks in a group of its own.
    sizes = groups.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.hash("doc_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    blocks = groups.join(sizes, "center").select("center", "doc_id", own.alias("own"), other)
    blocks = blocks.select("center", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    keys = ["center", "low", "high"]
    posted = blocks.join(classes, "doc_id").select(*keys, "doc_id", "set_key", "signature")
    members = stage(posted.groupBy(keys).applyInArrow(agreeing, "center long, low int, high int, doc_id long, set_key binary"), "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def link(table: pa.Table) -> pa.Table:
        hashes, found = WordHashes(), {}
        for doc, key, text in zip(*(table[c].to_pylist() for c in ("doc_id", "set_key", "text")), strict=True):
            own = shingles(text or b"", words, hashes)
            if xxhash.xxh3_128_digest(own.tobytes()) == key:  # not another row with the same id
                found[doc, key] = own
        ids = np.array([doc for doc, _ in found], np.int64)
        linked = similar(list(found.values()), percent)
        least, before = ids, None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        return pa.table({"a": ids[least < ids], "b": least[least < ids]})

    links = members.join(possible(texts, members), "doc_id").groupBy(keys).applyInArrow(link, "a long, b long")
    components = connected_components(links)
    named = classes.join(components, classes["doc_id"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sets.join(named, "set_key", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.equal_null("doc_id", "component_id").alias("kept"), "text_key"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of ``folder`` by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
