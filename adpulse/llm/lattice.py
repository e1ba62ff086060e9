"""Probability of whole texts under a unigram model of subword pieces.

A word can be cut into pieces of an existing vocabulary in many ways, which form
a lattice. The forward recursion adds up the probabilities of all of them in log
space, so a text's score does not depend on one chosen segmentation. The pieces'
weights come from their counts in the training texts. Words of the training
texts are also pieces of their own; what they weigh together is one less the
share of words that occur once there, which estimates how often new words come.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.encoder import shared_bpe
from adpulse.llm.language import held_out
from adpulse.llm.staging import stage

LONGEST = 1024  # bytes of a word that are scored as one lattice; longer ones, as in texts without spaces, are cut
BLOCK_BYTES = 32 << 20  # text that is scored together, unless a single one is longer
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCKS = pa.schema([("block", pa.int64()), ("number", pa.int32()), ("word", pa.string()), ("n", pa.int64()),
                    ("doc_id", pa.int64()), ("training", pa.bool_()), ("words", pa.list_(pa.int32()))])
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def words_of(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The lower-cased words of each text, cut at ASCII white space; null counts as empty."""
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


class Lattice:
    """Pieces by length, each with its log10 probability."""

    def __init__(self, tokens: dict[int, bytes], log_weight: np.ndarray):
        by_size: dict[int, list[int]] = {}
        for i, token in tokens.items():
            by_size.setdefault(len(token), []).append(i)
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted(by_size.keys() - {0}):
            ids = np.array(by_size[size], np.int64)
            letters = np.frombuffer(b"".join(tokens[i] for i in ids.tolist()), np.uint8).reshape(-1, size)
            keys = _prefix_hashes(letters)[:, -1]
            order = np.argsort(keys)
            self.pieces[size] = keys[order], log_weight[ids[order]]

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word over all its segmentations, none of which crosses a multiple of ``LONGEST``."""
        parts = sorted((len(w[at:at + LONGEST]), i, w[at:at + LONGEST]) for i, w in enumerate(words) for at in range(0, len(w), LONGEST))
        sizes = np.array([size for size, _, _ in parts], np.int64)
        out, start = np.zeros(len(words)), 0
        while start < len(parts):
            # Words of about the same length step through the lattice together, the shorter ones padded.
            stop = int(np.searchsorted(sizes, sizes[start] * 5 // 4, "right"))
            stop = min(stop, start + 1_000_000 // int(sizes[stop - 1]))
            longest = int(sizes[stop - 1])
            letters = np.frombuffer(b"".join(w.ljust(longest, b"\0") for _, _, w in parts[start:stop]), np.uint8).reshape(-1, longest)
            np.add.at(out, [i for _, i, _ in parts[start:stop]], self._forward(letters)[sizes[start:stop], np.arange(stop - start)])
            start = stop
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """log10 probability of every prefix (first axis) of each row of letters."""
        hashes = _prefix_hashes(letters)
        powers = np.multiply.accumulate(np.full(max(self.pieces), STEP))
        reached = np.full((letters.shape[1] + 1, len(letters)), -np.inf)
        reached[0] = 0
        for end in range(1, letters.shape[1] + 1):
            ways = []
            for size, (keys, values) in self.pieces.items():
                if size <= end:
                    key = hashes[:, end] - hashes[:, end - size] * powers[size - 1]
                    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    ways.append(np.where(keys[at] == key, values[at] + reached[end - size], -np.inf))
            best = np.maximum(np.max(ways, axis=0), -1e300)  # finite where no way leads
            reached[end] = best + np.log10(np.sum(np.power(10.0, np.array(ways) - best), axis=0))
        return reached


def _prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of each row, the empty one first."""
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    for i in range(letters.shape[1]):
        out[:, i + 1] = out[:, i] * STEP + (letters[:, i].astype(np.uint64) + np.uint64(1))
    return out


def blocks_of(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut the batch so that the texts of a part have at most ``size`` bytes together, or are a single one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right")))
        yield batch.slice(start, stop - start)
        start = stop


def score_texts(docs: DataFrame, training: Column, tokenizer: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) under the model of its ``training`` rows.

    Words are lower-cased and cut at ASCII white space; each text ends with one
    end token, so null and empty texts have that alone. Returns a row per input
    row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word unigrams with one added to each count) and
    score (subword lattice), both in log10.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        config = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's distinct words, and its texts as numbers of these words."""
        block = TaskContext.get().partitionId() << 32
        for rows in (part for batch in batches for part in blocks_of(batch, block_bytes)):
            split = words_of(rows["text"])
            coded = split.flatten().dictionary_encode()
            real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
            number, sizes = coded.indices.to_numpy(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(split)), sizes)[real[number]]
            number = number[real[number]]
            learned = rows["training"].to_numpy(zero_copy_only=False)
            n = np.bincount(number[learned[text]], minlength=len(real))[real]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(split)))])
            words = pa.table({"block": np.full(len(n), block), "number": np.flatnonzero(real).astype(np.int32), "word": coded.dictionary.filter(pa.array(real)), "n": n})
            texts = pa.table({"block": np.full(len(split), block), "doc_id": rows["doc_id"], "training": rows["training"],
                              "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number, pa.int32()))})
            for table in (words, texts):
                yield from pa.concat_tables([BLOCKS.empty_table(), table], promote_options="default").cast(BLOCKS).to_batches()
            block += 1

    blocks = stage(docs.mapInArrow(count, "block long, number int, word string, n long, doc_id long, training boolean, words array<int>"), "lattice")
    seen = blocks.where("word is not null").select(F.col("block").alias("in_block"), "number", "word", "n")
    texts = blocks.where("words is not null").select("block", "doc_id", "training", "words")
    words = stage(seen.groupBy("word").agg(F.sum("n").alias("n")), "lattice")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(config.value)
        weights = np.zeros(len(bpe.lengths))
        for batch in batches:
            unsafe = pc.match_substring_regex(batch["word"], bpe.unsafe)
            plain = batch.filter(pc.invert(unsafe))
            ids, sizes = bpe.encode_spaced(plain["word"].to_pylist())
            weights += np.bincount(ids, np.repeat(plain["n"].to_numpy(), sizes), len(weights))
            for row in batch.filter(unsafe).to_pylist():
                np.add.at(weights, bpe.encode_one(" " + row["word"]), row["n"])
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used].astype(np.int64))], names=["piece", "n"])

    # One row for each piece of the vocabulary at most.
    counted = words.where("n > 0").mapInArrow(pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    bpe = shared_bpe(config.value)
    weights = np.ones(len(bpe.lengths))
    weights[[r.piece for r in counted]] += [r.n for r in counted]
    end_count = texts.where("training").count()
    whole = weights.sum() + end_count + 1
    log_weight, log_end = np.log10(weights / whole), float(np.log10((end_count + 1) / whole))
    sent = spark.sparkContext.broadcast(log_weight)

    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("kinds"),
                      F.count_if(F.col("n") == 1).alias("once")).first()
    train_tokens = known["n"] + end_count
    log_base = float(np.log10(train_tokens + known["kinds"] + bool(end_count) + 1))
    new = (known["once"] + 1) / (train_tokens + 1)

    def mixed(n: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """A token as one piece, or else in smaller ones."""
        return np.logaddexp(np.log(np.maximum((1 - new) * n / max(train_tokens, 1), 1e-300)), np.log(new) + log_p * np.log(10)) / np.log(10)

    log_end = float(mixed(np.array([end_count]), np.array([log_end]))[0])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared_bpe(config.value).tokens, sent.value)
        for batch in batches:
            spaced = [b" " + w for w in batch["word"].cast(pa.binary()).to_pylist()]
            log_p = mixed(batch["n"].to_numpy(), lattice.score(spaced))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(log_p)], names=["word", "n", "log_p"])

    weighed = seen.select("in_block", "number", "word").join(words.mapInArrow(weigh, "word string, n long, log_p double"), "word").drop("word")

    def add_up(texts: pa.Table, weighed: pa.Table) -> pa.Table:
        split = texts["words"].combine_chunks()
        row = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        number = weighed["number"].to_numpy()
        place = np.zeros(number.max(initial=-1) + 1, np.int64)
        place[number] = np.arange(len(number))
        at = place[split.flatten().to_numpy()]
        n, log_p = weighed["n"].to_numpy(), weighed["log_p"].to_numpy()
        tokens = np.bincount(row, minlength=len(split)) + 1

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values[at], len(split))

        return pa.table({
            "doc_id": texts["doc_id"], "held_out": pc.invert(texts["training"]), "n_tokens": tokens,
            "n_known": total(n > 0).astype(np.int64) + bool(end_count), "train_tokens": np.full(len(split), train_tokens),
            "base_score": total(np.log10(n + 1)) + np.log10(end_count + 1) - tokens * log_base, "score": total(log_p) + log_end})

    return texts.groupBy("block").cogroup(weighed.groupBy("in_block")).applyInArrow(add_up, SCORES)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``folder``, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, ~held_out("doc_id", 7), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
