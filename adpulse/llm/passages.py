"""Removal of passages that occur more than once, by sorted suffixes in two stages.

Two copies of a long string agree on where the smallest hash among its shorter
substrings lies. These places are the only suffixes that are sorted directly:
equal substrings bring their surroundings together, ordered by what follows. The
order of the suffixes that start one byte earlier is then induced by a bucket
pass over that byte, and so on through the surroundings. In every order equal
strings are neighbours, and the common prefix of neighbours shows which strings
of the wanted length repeat.

Where very many different surroundings have one anchor, they are not sorted
together. Each string around the anchor is counted by its hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from adpulse.llm.staging import small_batches, stage, text_bytes, whole_groups

BASE = 0x9E3779B97F4A7C15
PLACES = "row_key long, place int, anchor long, around long"
AROUND = "anchor long, around long, before binary, after binary"
WINDOWS = "anchor long, around long, step int, string long"
COVERS = "anchor long, around long, start int, stop int"


class Powers:
    """Powers of the hash's base and of its inverse, for texts of any length."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(2 * size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    step = 1
    while step * 2 <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: bytes, size: int, anchor: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the text's anchors, their hashes and the hashes of their surroundings.

    An anchor is a substring of ``anchor`` bytes with the smallest hash in some
    string of ``size`` bytes, so each such string holds one.
    """
    if len(text) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    up, down = powers.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:len(text)], out=sums[1:])
    count = len(text) - anchor + 1
    hashes = (sums[anchor:] - sums[:count]) * down[:count]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width = size - anchor + 1
    smallest = np.pad(sliding(hashes, width, np.minimum), width - 1)
    places = np.flatnonzero(sliding(smallest, width, np.maximum) == hashes)
    start, stop = np.maximum(places - width + 1, 0), np.minimum(places + size, len(text))
    around = (sums[stop] - sums[start]) * down[start] + ((places - start) * size + stop - places).astype(np.uint64)
    return places, hashes[places], around


def repeated_windows(table: pa.Table, size: int, anchor: int) -> pa.Table:
    """Which part of each surrounding is covered by strings of ``size`` bytes that others share.

    ``table`` has the bytes before and after each anchor, sorted by anchor and
    then by what follows it. All covering strings hold the anchor, so they
    overlap and cover one stretch, given relative to the anchor's start.
    """
    reach, rows = size - anchor, table.num_rows
    names = np.asarray(table["anchor"])
    after, after_size = _matrix(table["after"], reach, from_end=False)
    before, before_size = _matrix(table["before"], reach, from_end=True)
    same = (after[1:] == after[:-1]) & (np.arange(reach) < np.minimum(after_size[1:], after_size[:-1])[:, None])
    common = np.where(same.all(axis=1), reach, (~same).argmax(axis=1)) if reach else np.zeros(rows - 1, int)
    common[names[1:] != names[:-1]] = -1
    least, most = np.full(rows, size), np.full(rows, -1)
    order, left = np.arange(rows), np.zeros(rows, np.int64)
    for step in range(reach + 1):
        if step:
            has = before_size[order] >= step
            order, left = order[has], left[has]
            byte = before[order, step - 1]
            bucket = np.argsort(byte, kind="stable")
            order, left, byte = order[bucket], left[bucket], byte[bucket]
            left = np.concatenate([[0], np.cumsum((byte[1:] != byte[:-1]) | (left[1:] != left[:-1]))])[:len(order)]
        right = np.concatenate([[0], np.cumsum(common < reach - step)])[order]
        equal = np.flatnonzero((left[1:] == left[:-1]) & (right[1:] == right[:-1]))
        shared = np.concatenate([order[equal], order[equal + 1]])
        least[shared] = np.minimum(least[shared], step)
        most[shared] = step
    found = np.flatnonzero(most >= 0)
    return pa.table({"anchor": table["anchor"].take(found), "around": table["around"].take(found),
                     "start": pa.array(-most[found], pa.int32()), "stop": pa.array(size - least[found], pa.int32())})


def hashed_windows(table: pa.RecordBatch, size: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Every string of ``size`` bytes that holds the anchor: how many bytes before it belong to the string, and a hash."""
    reach = size - anchor
    (after, after_size), (before, before_size) = (_matrix(table[c], reach, c == "before") for c in ("after", "before"))
    ahead, back = _prefix_hashes(after), _prefix_hashes(before)
    for step in range(reach + 1):
        rows = np.flatnonzero((before_size >= step) & (after_size >= reach - step))
        string = (back[rows, step] * np.uint64(0xBF58476D1CE4E5B9)) ^ (ahead[rows, reach - step] + np.uint64(step))
        yield pa.RecordBatch.from_arrays([table["anchor"].take(pa.array(rows)), table["around"].take(pa.array(rows)),
                                          pa.array(np.full(len(rows), step, np.int32)), pa.array(string.view(np.int64))],
                                         names=["anchor", "around", "step", "string"])


def _prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of every prefix of each row, the empty one first."""
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    for i in range(letters.shape[1]):
        mixed = (out[:, i] ^ (letters[:, i].astype(np.uint64) + np.uint64(1))) * np.uint64(BASE)
        out[:, i + 1] = mixed ^ (mixed >> np.uint64(32))
    return out


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first ``width`` bytes of each value, or the last ones backwards, and how many there are."""
    values = column.to_pylist()
    sizes = np.array([len(v) for v in values])
    data = b"".join((v[::-1] if from_end else v).ljust(width, b"\0") for v in values)
    return np.frombuffer(data, np.uint8).reshape(len(values), width), sizes


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate gaps."""
    kept, end, gaps = [], 0, 0
    for start, stop in sorted((max(0, a), min(b, len(text))) for a, b in spans):
        if start > end or not gaps:
            kept.append(text[end:start])
            gaps += 1
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), gaps


def remove_repeats(docs: DataFrame, size: int = 200, anchor: int = 100, replace: bool = False, together: int = 50_000) -> DataFrame:
    """Cut every byte of ``docs`` (doc_id, text) that a repeated string of ``size`` bytes covers.

    A string repeats if it also starts anywhere else, in the same text or
    another; all copies are cut. Adds kept (the remaining bytes), n_bytes,
    n_removed and n_spans to the columns of ``docs``. Null counts as empty, and
    repeated rows are copies of each other. With ``replace``, the remaining bytes
    also become the text, less characters of which only a part remains. At most
    ``together`` different surroundings of one anchor are sorted in one task.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "row_key", "spans")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    reach, columns = size - anchor, docs.columns
    added = ["kept", "n_bytes", "n_removed", "n_spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found = [anchors(text, size, anchor, powers) for text in text_bytes(batch["text"])]
            if found:
                places, hashes, around = (np.concatenate(x) for x in zip(*found, strict=True))
                keys = np.repeat(np.asarray(batch["row_key"]), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places, pa.int32()), pa.array(hashes.view(np.int64)),
                                                  pa.array(around.view(np.int64))], names=["row_key", "place", "anchor", "around"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(p["anchor"], p["around"], text[max(0, p["place"] - reach):p["place"]], text[p["place"] + anchor:p["place"] + size])
                    for text, places in zip(text_bytes(batch["text"]), batch["places"].to_pylist(), strict=True) for p in places]
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 10_000], strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                                 names=["anchor", "around", "before", "after"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", 50_000):
            yield from repeated_windows(table, size, anchor).to_batches()

    def windowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from hashed_windows(batch, size, anchor)

    places = stage(keyed.select("row_key", "text").mapInArrow(scan, PLACES), "passages")
    shared = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    places = stage(places.join(shared, "anchor"), "passages")
    surroundings = places.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "place")).alias("at"))
    kinds = surroundings.groupBy("anchor").agg(F.count("*").alias("kinds"))
    surroundings = stage(surroundings.join(kinds, "anchor"), "passages")
    # Surroundings that occur twice repeat as a whole; the others are compared with those of the same anchor.
    whole = surroundings.where("n > 1").select("anchor", "around", F.lit(-reach).alias("start"), F.lit(size).alias("stop"))

    def fetched(chosen: Column) -> DataFrame:
        wanted = surroundings.where(chosen).groupBy("at.row_key").agg(F.collect_list(F.struct("anchor", "around", "at.place")).alias("places"))
        # With all columns kept, this join and the last one read the same shuffled texts.
        return keyed.join(wanted, "row_key").mapInArrow(fetch, AROUND)

    few = fetched((F.col("kinds") > 1) & (F.col("kinds") <= together))
    compared = few.repartition("anchor").sortWithinPartitions("anchor", "after").mapInArrow(compare, COVERS)
    crowded = F.col("kinds") > max(together, 1)
    if not surroundings.where(crowded).isEmpty():
        windows = stage(fetched(crowded), "passages").mapInArrow(windowed, WINDOWS)
        key = ["anchor", "step", "string"]
        repeated = windows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
        compared = compared.union(windows.join(repeated, key).select(
            "anchor", "around", (-F.col("step")).alias("start"), (size - F.col("step")).alias("stop")))
    covers = whole.union(compared).groupBy("anchor", "around").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = places.join(covers, ["anchor", "around"]).groupBy("row_key").agg(
        F.collect_set(F.struct((F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("stop")).alias("stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(len(text), *cut_spans(text, [(s["start"], s["stop"]) for s in spans or ()]))
                     for text, spans in zip(text_bytes(batch["text"]), batch["spans"].to_pylist(), strict=True)]
            counts = [[size for size, _, _ in found], [size - len(left) for size, left, _ in found], [gaps for _, _, gaps in found]]
            rest = batch.select(columns)
            if replace:
                left = pa.array([left.decode("utf-8", "ignore") for _, left, _ in found], pa.string())
                rest = rest.set_column(columns.index("text"), "text", left)
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([left for _, left, _ in found], pa.binary()),
                                              *(pa.array(c, pa.int64()) for c in counts)], names=[*columns, *added])

    out = StructType([*docs.schema, *(StructField(c, LongType() if c != "kept" else BinaryType()) for c in added)])
    return keyed.join(spans, "row_key", "left").mapInArrow(cut, out)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without strings of 200 bytes that repeat."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
