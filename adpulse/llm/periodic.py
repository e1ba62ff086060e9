"""Text that repeats itself: runs of words with a small period.

Words are appended to a detector in portions. Of every completed block of a power
of two in length there is a catcher that waits for the block to come again: a
block of ``size`` words looks for periods from ``size`` up to twice that. Each
appended word advances the comparison of the words before it with the catcher
that is due there, one per size. Two neighbouring blocks that both come again at
the same distance are a square in the making; it is followed word by word to both
sides and becomes a run, which grows as long as the appended words keep its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.llm.staging import text_bytes

TIMES = 4
SHORTEST = 6
PORTION = 1 << 16
BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: long, length: long, period: long>>"


class SquareDetector:
    """Finds stretches of at least ``TIMES`` periods and ``SHORTEST`` words that no neighbouring word extends."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.int64)
        self.sums = np.zeros(1, np.uint64)  # of the words before each place, weighed by powers of BASE
        self.powers = np.ones(1, np.uint64)
        self.compared: list[int] = []  # per size, the places whose words have met their catcher
        self.followed: dict[int, list[int]] = {}  # per period, the latest stretch that keeps it

        self.found: dict[tuple[int, int], int] = {}  # (start, period) to end

    def append(self, words: np.ndarray) -> None:
        """Take in further words, given as numbers that are equal where the words are."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words])
        n = len(self.words)
        with np.errstate(over="ignore"):
            factors = np.full(len(words), BASE, np.uint64)
            powers = np.cumprod(np.concatenate([self.powers[-1:], factors]))
            weighed = (words.astype(np.uint64) + np.uint64(1)) * powers[:-1]
            self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(weighed)])
            self.powers = np.concatenate([self.powers, powers[1:]])
        for period, stretch in self.followed.items():
            if stretch[1] == old:
                stretch[1] = self._end(old, period)
                self._keep(period, *stretch)
        level = 0
        while TIMES << level <= n:
            self._catch(level)
            level += 1

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of all runs so far, in this order."""
        return sorted((start, end - start, period) for (start, period), end in self.found.items())

    def _caught(self, at: np.ndarray, level: int) -> np.ndarray:
        """Whether the block that is due at each place is equal to the words that begin there."""
        size = 1 << level
        block = ((at >> level) - 1) << level
        with np.errstate(over="ignore"):
            return (self.sums[block + size] - self.sums[block]) * self.powers[at - block] == self.sums[at + size] - self.sums[at]

    def _catch(self, level: int) -> None:
        size = 1 << level
        if level == len(self.compared):
            self.compared.append(2 * size)  # the first place with two blocks before it
        at = np.arange(self.compared[level], len(self.words) - size + 1)
        if not len(at):
            return
        self.compared[level] = len(self.words) - size + 1
        at = at[self._caught(at, level)]
        at = at[self._caught(at - size, level)]
        block = ((at >> level) - 1) << level
        if len(at) and self.found:
            # Within a run, blocks come again at every multiple of its period.
            known = sorted((start, end) for (start, period), end in self.found.items() if period <= size)
            if known:
                starts, ends = np.array(known).T
                reach = np.concatenate([[0], np.maximum.accumulate(ends)])[np.searchsorted(starts, block - size, "right")]
                new = reach < at + size
                at, block = at[new], block[new]
        for place, period in zip(block.tolist(), (at - block).tolist(), strict=True):
            latest = self.followed.get(period)
            if latest is None or place >= latest[1] - period:
                start, end = self._start(place, period), self._end(place + period, period)
                self.followed[period] = [start, end]
                self._keep(period, start, end)

    def _keep(self, period: int, start: int, end: int) -> None:
        if end - start >= max(SHORTEST, TIMES * period):
            self.found[start, period] = end

    def _end(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word differs from the one a period before."""
        width = 16
        while at < len(self.words):
            differ = np.flatnonzero(self.words[at:at + width] != self.words[at - period:at - period + width][:len(self.words) - at])
            if len(differ):
                return at + int(differ[0])
            at, width = min(at + width, len(self.words)), 2 * width
        return at

    def _start(self, at: int, period: int) -> int:
        """The first place from which on, up to ``at``, every word is equal to the one a period later."""
        width = 16
        while at > 0:
            low = max(0, at - width)
            differ = np.flatnonzero(self.words[low:at] != self.words[low + period:at + period])
            if len(differ):
                return low + int(differ[-1]) + 1
            at, width = low, 2 * width
        return at


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``."""
    numbers: dict[bytes, int] = {}
    detector = SquareDetector()
    for first in range(0, len(words), PORTION):
        portion = words[first:first + PORTION]
        detector.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in portion), np.int64, len(portion)))
    return detector.runs()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period left of each run."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text of ``docs`` (doc_id, text).

    Words are separated by ASCII white space. Returns a row per input row: doc_id,
    ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``, the text with only the first period of each run, its words
    joined by one space. Null and empty texts have no runs and collapse to an
    empty text; repeated rows each give a row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in text_bytes(batch["text"]):
                words = text.split()
                runs = runs_of(words)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(collapsed(words, runs) if runs else words).decode())
            fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(fields)), pa.array(texts, pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    runs = F.lit(None).cast(RUNS).alias("runs")
    schema = StructType(docs.select("doc_id", runs, F.lit("").alias("collapsed")).schema.fields)
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
