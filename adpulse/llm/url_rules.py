"""Allow and block rules for urls, looked up in a cascade of Bloom filters.

A Bloom filter never misses a listed key but also lets some others pass. All
keys that the corpus can ask for are known, so the first filter's false
positives are listed in a second filter, whose false positives among the listed
keys go into a third, and so on until none is left. Over these keys the cascade
then answers exactly, in about a dozen bits per listed key and without a join.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import stage

HASHES = 5
BITS_PER_KEY = 10
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _bits(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit positions of each key in the filter of one level: a row per key."""
    step = np.arange(HASHES, dtype=np.uint64) + np.uint64(level * HASHES + 1)
    mixed = first.view(np.uint64)[:, None] + step * (second.view(np.uint64)[:, None] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(20)) % np.uint64(size)


class Cascade:
    """Filters in order; keys are given as two 64-bit hashes."""

    def __init__(self, filters: list[np.ndarray]):
        self.filters = filters

    def passes(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        words = self.filters[level]
        bits = _bits(first, second, level, len(words) * 64)
        return ((words[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: it is if the first filter that stops it is of an odd level."""
        listed = np.zeros(len(first), bool)
        live = np.arange(len(first))
        for level in range(len(self.filters)):
            on = self.passes(first[live], second[live], level)
            listed[live[~on]] = level % 2 == 1
            live = live[on]
        listed[live] = len(self.filters) % 2 == 1
        return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key, F.lit(2)).alias("second")]


def _fill(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """Filter words of one level, set on the executors; only the words, sized by the keys, reach the driver."""
    size = 64 * max(1, -(-count * BITS_PER_KEY // 64))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch["first"].to_numpy(), batch["second"].to_numpy(), level, size).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], names=["word", "bits"])

    out = np.zeros(size // 64, np.int64)
    for row in keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        out[row.word] = row.bits
    return out.view(np.uint64)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade over the hashes (first, second) of ``listed`` that is exact for every key of ``universe``."""
    spark = listed.sparkSession
    inside = stage(listed.distinct(), "url-keys")
    count = inside.count()
    cascade = Cascade([])
    outside = universe.join(inside, ["first", "second"], "left_anti").distinct()
    while count:
        level = len(cascade.filters)
        cascade.filters.append(_fill(inside, level, count))
        sent = spark.sparkContext.broadcast(cascade.filters)

        def passing(batches: Iterator[pa.RecordBatch], level: int = level, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                on = Cascade(sent.value).passes(batch["first"].to_numpy(), batch["second"].to_numpy(), level)
                yield batch.filter(pa.array(on))

        false = stage(outside.mapInArrow(passing, "first long, second long"), "url-keys")
        inside, outside, count = false, inside, false.count()
    return cascade


def url_parts(url: str) -> tuple[Column, Column]:
    """Lower-case host and path of a url column; both are empty without ``://`` or for null."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict on every url of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest rule wins, and block wins over allow for one key. Urls that no
    rule fits are allowed, with a null rule. Null urls and urls without ``://``
    have an empty host and path. Returns page_id, host, path, rule and verdict,
    one row per input row.
    """
    spark = pages.sparkSession
    rules = rules.where("host is not null and path is not null").withColumn("key", F.concat("host", "path"))
    shapes = rules.select((F.size(F.split("host", r"\."))).alias("labels"), F.length("path").alias("letters")).distinct().collect()
    host, path = url_parts("url")
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    # Every key that a url can match: its host's last labels with its path's first letters, longest first.
    keys = F.array_distinct(F.filter(F.array(*[
        F.when(F.length("path") >= s.letters, F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.letters)))
        for s in shapes] or [F.lit(None).cast("string")]), lambda k: k.isNotNull()))
    urls = urls.withColumn("keys", F.array_sort(keys, lambda a, b: F.length(b) - F.length(a)))
    universe = urls.select(F.explode("keys").alias("key")).select(*_hashes(F.col("key")))
    listed = rules.select(*_hashes(F.col("key")))
    blocked = rules.where("verdict = 'block'").select(*_hashes(F.col("key")))
    any_rule, block = build_cascade(listed, universe), build_cascade(blocked, listed)
    sent = spark.sparkContext.broadcast((any_rule.filters, block.filters))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_rule, block = map(Cascade, sent.value)
        for batch in batches:
            keys = batch["keys"]
            flat, first, second = keys.flatten(), batch["first"].flatten().to_numpy(), batch["second"].flatten().to_numpy()
            row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
            hit = np.flatnonzero(any_rule.contains(first, second))
            at = np.full(len(keys), -1)
            at[row[hit][::-1]] = hit[::-1]  # the first hit of a row is its longest
            found = at >= 0
            verdict = np.full(len(keys), "allow", object)
            verdict[np.flatnonzero(found)[block.contains(first[at[found]], second[at[found]])]] = "block"
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["path"],
                                              flat.take(pa.array(at, mask=~found)), pa.array(verdict, pa.string())],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    hashed = urls.select(F.col("page_id").cast("long"), "host", "path", "keys",
                         F.transform("keys", lambda k: _hashes(k)[0]).alias("first"), F.transform("keys", lambda k: _hashes(k)[1]).alias("second"))
    return hashed.mapInArrow(match, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standing rules on every page of ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
