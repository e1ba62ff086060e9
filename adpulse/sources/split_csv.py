"""Records of large CSV files whose quoted fields may hold line breaks.

A line break inside quotes ends no record, and a task that starts in the middle of
a file cannot tell whether quotes are open there. Each split is therefore read once
for both cases. That settles how every split begins, and all of them can be cut into
records side by side; only records that cross a border are brought together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark import RDD, cloudpickle
from pyspark.sql import SparkSession

# Splits are read on executors; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_quotes(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one was at its start."""
    at = 0
    if not inside:  # only a quote at the start of a field opens one
        line = "," + line
        at = line.find(',"') + 2
        if at == 1:
            return False
    while (at := line.find('"', at)) >= 0:
        if line.startswith('"', at + 1):
            at += 2
            continue
        at = line.find(',"', at) + 2
        if at == 1:
            return False
    return True


def records(lines: Iterable[str], inside: bool) -> Iterator[tuple[bool, str]]:
    """Whether it is complete, and text, of each record; the first continues an earlier one if ``inside``."""
    held = []
    for line in lines:
        held.append(line)
        if '"' in line:
            inside = in_quotes(line, inside)
        if not inside:
            yield True, "\n".join(held)
            held = []
    if held:
        yield False, "\n".join(held)


def survey(rows: Iterator[tuple[int, str]]) -> Iterator[tuple[str | None, list[bool], bool]]:
    """Header if a file starts here, whether quotes are open at the end (begun outside, inside), and whether a record ends if begun inside."""
    first = next(rows, (None, ""))
    lines = (line for _, line in chain([first], rows))
    header = next((text for _, text in records(lines, False) if text.strip("\r")), "") if first[0] == 0 else None
    ends, closes = [False, True], False
    for line in lines:
        if '"' in line:
            ends = [in_quotes(line, inside) for inside in ends]
            closes = closes or not ends[1]
    if header is not None:  # if lines end in \r alone, this "header" is the whole file; its first line and one character more tell so
        name, mark, rest = header.partition("\r")
        header = name + mark + rest[:1]
    yield header, ends, closes


def split_records(spark: SparkSession, path: str, split_bytes: int) -> tuple[set[str], RDD]:
    """The different headers of the CSV files in ``path``, and their records as texts without the headers.

    No task reads much more than ``split_bytes``. The files are read once by this call
    and again for the records. Line breaks are ``\\n`` or, if the header ends so, ``\\r\\n``.
    """
    lines = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"mapreduce.input.fileinputformat.inputdir": path.replace("\\", "\\\\").replace(",", "\\,"),
              "mapreduce.input.fileinputformat.input.dir.nonrecursive.ignore.subdirs": "true",
              "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes), "textinputformat.record.delimiter": "\n"})
    begins, borders, headers = [], set(), set()
    opened, crlf = None, False  # the split where the record began that is open now
    for i, (header, ends, closes) in enumerate(lines.mapPartitions(survey).collect()):
        if header is not None:
            opened, crlf = None, header.endswith("\r")
            if header:
                headers.add(header.removesuffix("\r"))
        begins.append((header is not None, opened, crlf))
        still_open = ends[opened is not None]
        if still_open or opened is not None:
            borders.add(i)
        if not still_open:
            opened = None
        elif opened is None or closes:
            opened = i

    def cut(i: int, rows: Iterator[tuple[int, str]]) -> Iterator[tuple[int | None, str]]:
        at_header, owner, crlf = begins[i]
        for complete, text in records((line for _, line in rows), owner is not None):
            if crlf:
                text = text.removesuffix("\r").replace("\r\n", "\n")
            if owner is not None or not complete:
                yield i if owner is None else owner, text
            elif text and not at_header:
                yield None, text
            at_header, owner = at_header and not text, None

    def whole(i: int, rows: Iterator[tuple[int, str]]) -> Iterator[str]:
        return (text for owner, text in cut(i, rows) if owner is None)

    def parts(i: int, rows: Iterator[tuple[int, str]]) -> Iterator[tuple[int, tuple[int, str]]]:
        return ((owner, (i, text)) for owner, text in cut(i, rows) if owner is not None) if i in borders else iter(())

    found = lines.mapPartitionsWithIndex(whole)
    if borders:
        crossing = lines.mapPartitionsWithIndex(parts).groupByKey(-(-len(borders) // 100))
        found = found.union(crossing.map(lambda record: "\n".join(text for _, text in sorted(record[1]))))
    return headers, found
