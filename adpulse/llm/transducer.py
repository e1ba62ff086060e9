"""Byte-level BPE through a lexicon automaton of the corpus's frequent words.

The frequent words are compiled into a minimal acyclic automaton that shares
prefixes and suffixes. Its arcs carry numbers that add up to a word's place in
the lexicon, which points at the word's ids. The arrays are written once to the
shared folder and memory-mapped by the tasks; words outside the lexicon are
merged exactly.
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.encoder import ByteBpe, encode_texts, shared_bpe
from adpulse.llm.staging import stage
from adpulse.session import new_run_dir

LONGEST = 64  # bytes of a word in the lexicon; in texts without spaces, whole sentences would be words
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def minimal_automaton(words: list[bytes]) -> np.ndarray:
    """Arcs of the smallest acyclic automaton of the sorted distinct ``words``.

    One row per arc, sorted by its first column: state * 256 + byte, next state,
    number of words that come before those of this arc, and whether the next
    state ends a word. State 0 is the start.
    """
    known: dict[tuple, int] = {}
    arcs: list[tuple[int, int, int, int]] = []
    sizes: list[int] = [0]  # words below each state; the start is numbered last

    def close(node: list, start: bool = False) -> int:
        final, edges = node
        key = (final, tuple(edges))
        if key in known and not start:
            return known[key]
        state, before = 0 if start else len(sizes), final
        for byte, target, ends in edges:
            arcs.append((state * 256 + byte, target, before, ends))
            before += sizes[target]
        if not start:
            sizes.append(before)
            known[key] = state
        return state

    path: list[list] = [[0, []]]  # open states of the last word: [ends a word, arcs]
    last = b""
    for word in [*words, b""]:
        same = len(os.path.commonprefix([last, word]))
        for depth in range(len(last), same, -1):
            node = path.pop()
            path[-1][1].append((last[depth - 1], close(node), node[0]))
        path += [[0, []] for _ in word[same:]]
        if word:
            path[-1][0] = 1
        last = word
    close(path[0], start=True)
    return np.array(sorted(arcs), np.int64).reshape(-1, 4)


def look_up(arcs: np.ndarray, words: pa.Array) -> np.ndarray:
    """Place of each word in the lexicon, or -1; all words step through the automaton together."""
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    place = np.full(len(size), -1, np.int64)
    if not len(arcs):
        return place
    _, offsets, data = words.buffers()
    start = np.frombuffer(offsets, np.int32, len(size) + 1, words.offset * 4)[:-1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    keys = arcs[:, 0]
    live = np.flatnonzero(size > 0)
    state, count, depth = np.zeros(len(live), np.int64), np.zeros(len(live), np.int64), 0
    while len(live):
        key = state * 256 + data[start[live] + depth]
        arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        on = keys[arc] == key
        live, arc = live[on], arc[on]
        state, count, depth = arcs[arc, 1], count[on] + arcs[arc, 2], depth + 1
        done = size[live] == depth
        ends = done & (arcs[arc, 3] == 1)
        place[live[ends]] = count[ends]
        live, state, count = live[~done], state[~done], count[~done]
    return place


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """The most frequent space-separated words of all texts up to ``LONGEST`` bytes: ``limit`` or, as ties stay together, fewer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.split_pattern(pc.drop_null(batch["text"]), " ").flatten()
            found = pc.value_counts(parts.filter(pc.less_equal(pc.binary_length(parts), LONGEST)))
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))
    words = stage(words, "bpe-lexicon")
    # How often words come takes few values, so only these and the chosen words reach the driver.
    least, chosen = None, 0
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        chosen += row.words
        if chosen > limit:
            break
        least = row.n
    return [] if least is None else [r.word for r in words.where(F.col("n") >= least).select("word").collect()]


def compile_lexicon(bpe: ByteBpe, words: list[str]) -> dict[str, np.ndarray]:
    """Automaton of the words that can be encoded on their own, with their ids."""
    safe = pc.invert(pc.match_substring_regex(pa.array(words, pa.string()), bpe.unsafe))
    words = sorted({w for w, ok in zip(words, safe.to_pylist(), strict=True) if ok}, key=str.encode)
    ids, sizes = bpe.encode_spaced(words)
    return {"arcs": minimal_automaton([w.encode() for w in words]), "ids": ids, "ends": np.cumsum([0, *sizes])}


def save_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> dict[str, str]:
    """Store the arrays in the shared folder and have every executor fetch them; gives their file names."""
    context = spark.sparkContext
    folder = new_run_dir(spark, "bpe-lexicon")
    files = context._jvm.org.apache.hadoop.fs
    names = {}
    for name, array in arrays.items():
        names[name] = f"{name}-{uuid.uuid4().hex}.npy"
        path = files.Path(f"{folder}/{names[name]}")
        content = io.BytesIO()
        np.save(content, array)
        out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(content.getvalue()))
        out.close()
        context.addFile(f"{folder}/{names[name]}")
    return names


class Lexicon:
    """Memory-mapped lexicon that encodes spaced words, merging those that it lacks."""

    def __init__(self, bpe: ByteBpe, names: dict[str, str]):
        self.bpe = bpe
        arrays = {k: np.load(SparkFiles.get(name), mmap_mode="r") for k, name in names.items()}
        self.arcs, self.ids, self.ends = arrays["arcs"], arrays["ids"], arrays["ends"]

    def spaced(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        place = look_up(self.arcs, pa.array(parts, pa.string()))
        known = place >= 0
        merged, merged_sizes = self.bpe.encode_spaced([parts[i] for i in np.flatnonzero(~known)])
        sizes = np.empty(len(parts), np.int64)
        sizes[known] = self.ends[place[known] + 1] - self.ends[place[known]]
        sizes[~known] = merged_sizes
        # Both sources in one array, then each part's run of ids from its source.
        source = np.concatenate([self.ids, merged])
        begin = np.empty(len(parts), np.int64)
        begin[known] = self.ends[place[known]]
        begin[~known] = len(self.ids) + np.cumsum(merged_sizes) - merged_sizes
        first = np.cumsum(sizes) - sizes
        return source[np.repeat(begin - first, sizes) + np.arange(sizes.sum())], sizes


def encode_and_decode(docs: DataFrame, tokenizer: str, lexicon_words: int = 50_000) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), decode the ids again and digest both.

    Null and empty texts have no ids. Returns one row per input row, repeated
    rows included: doc_id, n_tokens, and the SHA-256 of the ids (little-endian
    unsigned 32-bit) and of the decoded text. The lexicon holds the
    ``lexicon_words`` most frequent words over all texts.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        raw = file.read()
    names = save_arrays(spark, compile_lexicon(shared_bpe(raw), frequent_words(docs, lexicon_words)))
    config = spark.sparkContext.broadcast(raw)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(config.value)
        lexicon = Lexicon(bpe, names)
        for batch in batches:
            found = list(encode_texts(bpe, batch["text"], lexicon.spaced))
            decoded = [bpe.decode(ids).decode("utf-8", "replace") for ids in found]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(ids) for ids in found], pa.int64()),
                pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in found], pa.string()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string()),
            ], names=[c.split()[0] for c in ENCODED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, ENCODED)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
