"""Language identification by rank-order profiles of character n-grams.

Each language's profile lists its most frequent n-grams in order. A text's own
most frequent n-grams are compared with every profile by the out-of-place
distance: how far each n-gram stands from its rank there. The nearest profile
names the language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adpulse.llm.staging import small_batches

UNKNOWN = "und"
PROFILE = 400
SHIFT = np.uint64(21)  # a code point has at most 21 bits, so three fit in a 64-bit integer


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, 2 for a letter and 1 for a mark, such as a vowel sign, which belongs to the word around it."""
    return np.fromiter((2 if chr(i).isalpha() else unicodedata.category(chr(i))[0] == "M" for i in range(0x110000)), np.uint8, 0x110000)


def grams(text: str) -> np.ndarray:
    """All 1- to 3-grams of the text's lower-case words, edges included, as integers; none without any letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    kinds = _letters()[points]
    if kinds.max() < 2:
        return np.empty(0, np.uint64)
    points = np.where(kinds > 0, points, 0).astype(np.uint64)
    pairs = (points[:-1] << SHIFT) | points[1:]
    triples = (pairs[:-1] << SHIFT) | points[2:]
    # Zeros stand for everything between words: at an edge they count, inside an n-gram they split words.
    return np.concatenate([points[points > 0], pairs[pairs > 0] | np.uint64(1 << 63), triples[points[1:-1] > 0]])


def count_grams(texts: Iterable[str], letters: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts and their counts, taking about ``letters`` characters at a time."""
    parts, waiting, size = [], [], 0
    for text in texts:
        waiting.append(text)
        size += len(text)
        if size >= letters:
            parts.append(np.unique(grams(" ".join(waiting)), return_counts=True))
            waiting, size = [], 0
    parts.append(np.unique(grams(" ".join(waiting)), return_counts=True))
    found, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return found, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language in ``labelled`` (text, lang), by rank."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[pa.Scalar]] = {}
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                found, n = count_grams(text.as_py() for text in texts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    totals = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    out: dict[str, np.ndarray] = {}
    for row in totals.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        out.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(found, np.int64).view(np.uint64) for lang, found in out.items()}


class Identifier:
    """Profiles as one sorted list of n-grams with their rank in each language."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.langs, self.size = sorted(profiles), size
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.known) + 1, len(self.langs)), size)  # the last row: in no profile
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for its own profile, 0 for nothing in common."""
        found, n = np.unique(grams(text or ""), return_counts=True)
        if not len(found) or not self.langs:
            return UNKNOWN, 0.0
        top = found[np.lexsort((found, -n))[:self.size]]
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        places = self.ranks[np.where(self.known[at] == top, at, len(self.known))]
        distance = np.where(places == self.size, self.size, abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(top)))


def identify(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """Add lang_pred and score to ``docs`` (doc_id, text and any others) by its text alone.

    Texts that are null or hold no letter get ``und`` and 0. Ties go to the
    language first in order. Every row is kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in small_batches(batches):
            found = [identifier.identify(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], names=[*keep, "lang_pred", "score"])

    docs = docs.select(keep)
    return docs.mapInArrow(predict, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def held_out(doc_id: Column | str, folds: int, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by the checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``, learned from three quarters of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text", "lang")
    known = profiles(docs.where(~held_out("doc_id", 4)))
    return identify(docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), "text"), known).drop("text")
