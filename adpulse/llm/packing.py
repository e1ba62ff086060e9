"""Best-fit packing of documents into fixed-length training sequences.

Packing is planned over the histogram of piece lengths, not over documents: the
histogram has at most one row per length up to the sequence length, whatever
the corpus. Each length's pieces are numbered, and the piece with rank r takes
the r-th slot that the plan holds for its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.encoder import encode_texts, shared_bpe
from adpulse.llm.staging import stage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
SLOTS = "length long, first long, last long, sequence_id long, per_sequence long, offset long"


def plan_slots(histogram: dict[int, int], size: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts: rows of ``SLOTS``, one per run of like sequences.

    A piece goes to the fullest open sequence that still holds it. All pieces of
    one length and all sequences with the same room left are placed in one step.
    """
    open_at: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    rooms: list[int] = []
    slots: list[tuple[int, ...]] = []
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_at:
                open_at[room] = []
                insort(rooms, room)
            open_at[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, first = size, sequences
                count = -(-left // (size // length))
                sequences += count
            else:
                room = rooms[at]
                first, count = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[at]
            each = min(room // length, left)
            filled = min(count, left // each)
            slots.append((length, rank, rank + filled * each - 1, first, each, size - room))
            leave(room - each * length, first, filled)
            leave(room, first + filled, count - filled)
            rank += filled * each
            left -= filled * each
    return slots


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: only the first may be shorter than ``size``."""
    if tokens <= size:
        return [(0, tokens)]
    first = tokens % size
    return [(0, first)] * bool(first) + [(start, size) for start in range(first, tokens, size)]


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Each text is encoded with the tokenizer file and followed by ``end_id``; null
    and empty texts are that one token. Returns a row per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset. Repeated rows are packed
    as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        config = spark.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, ranks = shared_bpe(config.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode_texts(bpe, batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for i, (start, length) in enumerate(cut(len(ids), size)):
                    rows.append((doc, i, start, length, zlib.crc32(ids[start:start + length]), task, ranks[length]))
                    ranks[length] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=[c.split()[0] for c in PIECES.split(", ")])

    # Stored once: ranks within a task hold only for the run that counted them.
    placed = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES), "packing")
    counts = placed.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r.length: r.n for r in placed.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, size), SLOTS).withColumnRenamed("sequence_id", "first_sequence") \
        .withColumnRenamed("offset", "first_offset")
    rank = F.col("task_rank") + F.col("base")
    nth = F.col("rank") - F.col("first")
    # The plan's size depends on the sequence length alone, so it can be sent to every task.
    return (placed.join(bases, ["length", "task"]).withColumn("rank", rank)
            .join(F.broadcast(slots), ["length"]).where(F.col("rank").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into 2048-token sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
