"""Storing intermediate tables in the shared folder and small Arrow helpers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adpulse.session import new_run_dir

SLICE_BYTES = 4 << 20  # texts that a Python worker takes at a time


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on files of a single
    executor, so they survive the loss of executors.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive runs of texts with at most ``size`` bytes, or with one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        limit = size + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield start, stop - start
        start = stop


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few megabytes of text, so that results with texts also leave in small ones."""
    for batch in batches:
        for start, length in slices(batch["text"]):
            yield batch.slice(start, length)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of a string column, one text at a time, as a batch can hold many megabytes; null counts as empty."""
    return (text.as_py() or b"" for text in column.cast(pa.binary()))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of at least ``rows`` rows that never split a value of ``key``."""
    kept: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(kept)
        keys = table[key]
        last, cut = keys[-1], table.num_rows
        low, high = 0, table.num_rows - 1
        while low < high:  # first row of the last group: equal keys are neighbours
            middle = (low + high) // 2
            if _same_to_end(keys, middle, last):
                high = middle
            else:
                low = middle + 1
        cut = low
        if cut:
            yield table.slice(0, cut)
        kept, count = table.slice(cut).to_batches(), table.num_rows - cut
    if kept:
        yield pa.Table.from_batches(kept)


def _same_to_end(keys: pa.ChunkedArray, index: int, last: pa.Scalar) -> bool:
    return keys[index].equals(last)
