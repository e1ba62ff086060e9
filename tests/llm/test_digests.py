"""Fingerprints, runs of repeated words and the manifest against plain versions of the same results.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from adpulse.llm import manifest, periodic
from adpulse.llm.fingerprint import fingerprint, joined, likeness, without

ODD = [None, "", " ", "\n", "a", "word " * 3000, "é中\n\x00 , !", "one line\nanother line\none line"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(1, "", "x"), (None, None, None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string")


def lanes_of(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.f for r in df.select("i", fingerprint(F.col("text")).alias("f")).orderBy("i").collect()]


def test_fingerprints_ignore_the_order_of_paragraphs_and_nothing_else(spark):
    a, b, c, d, e = lanes_of(spark, "one\ntwo\ntwo", "two\none\ntwo", "one\ntwo", "one\ntwo\ntwo\n", "onetwo\ntwo")
    assert a == b and len({tuple(x) for x in (a, c, d, e)}) == 4


def test_paragraphs_can_be_added_and_taken_out(spark):
    texts = ["red, green\nblue", "yellow\nred", "red, green\nblue\nyellow\nred"]
    df = spark.createDataFrame([tuple(texts)], "a string, b string, both string")
    a, b, both = (fingerprint(F.col(c)) for c in df.columns)
    assert df.select((joined(a, b) == both) & (without(both, b) == a)).first()[0]


def test_likeness_follows_the_common_part(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choice(["sun", "sea", "hill", "rain", "road", "tree"]) + str(rng.randrange(99)) for _ in range(7)) for _ in range(400)]
    pairs = [(lines[:200], lines[:200]), (lines[:200], lines[50:250]), (lines[:200], lines[100:300]), (lines[:200], lines[200:])]
    df = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    near = [r[0] for r in df.orderBy("i").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert near[0] == 1 and near == pytest.approx([1, 0.75, 0.5, 0], abs=0.3) and near[1] > near[2] > near[3]


def test_odd_texts_have_fingerprints(odd_docs):
    found = odd_docs.select("text", fingerprint(F.col("text")).alias("f"), likeness(fingerprint(F.col("text")), fingerprint(F.lit("a"))).alias("n")).collect()
    assert all(0 <= r.n <= 1 for r in found)
    assert len({tuple(r.f) for r in found if not r.text}) == 1


def plain_runs(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            end = i + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, period))
            if i > start and end - start >= max(6, 4 * period) and not smaller:
                found.append((start, end - start, period))
            i += 1
    return sorted(found)


@pytest.mark.parametrize("portion", [1, 5, 64, 1 << 16])
def test_runs_equal_a_plain_search(monkeypatch, portion):
    monkeypatch.setattr(periodic, "PORTION", portion)
    rng = random.Random(portion)
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(6)):
            unit = [rng.choice(b"abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 9))[:rng.randint(1, 50)]
        words = [b"%d" % w for w in words]
        assert periodic.runs_of(words) == plain_runs(words)


def test_runs_of_odd_texts(odd_docs):
    found = periodic.find_runs(odd_docs).collect()
    assert len(found) == odd_docs.count()
    runs = {r.doc_id: r for r in found}
    assert [tuple(r) for r in runs[5].runs] == [(0, 3000, 1)] and runs[5].collapsed == "word"
    assert runs[0].runs == [] and runs[0].collapsed == "" and runs[7].collapsed == "one line another line one line"
    assert periodic.find_runs(odd_docs.where("false")).count() == 0


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_places_fill_a_block_with_subtrees_in_one_piece():
    places = manifest.places(8)
    assert sorted(p for level in places for p in level) == list(range((3**8 - 1) // 2))
    top = [p for level in places[:4] for p in level]
    assert sorted(top) == list(range(40))  # the upper half of the height comes first
    below = [places[4 + d][i] for d in range(4) for i in range(3**d)]
    assert sorted(below) == list(range(40, 80))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_lead_to_the_root_of_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 3, "a": 10, "b": 9, "é": 28}
    rows = [(s, i, f"text {i}") for s, n in sizes.items() for i in range(n)] + [("a", 3, "text 3"), ("b", None, None)]
    df = spark.createDataFrame(rows, "source string, doc_id long, root string").repartition(4)
    df = df.withColumn("digest", manifest.row_digest([F.col("doc_id"), F.col("root")]))
    found = manifest.prove(df, levels=levels).withColumn("folded", manifest.fold(F.col("row.digest"), F.col("before"), F.col("after"))).collect()
    assert len(found) == len(rows)
    trees = {s: plain_root([r.row.digest for r in sorted((r for r in found if r.row.source == s), key=lambda r: (r.row.doc_id is not None, r.row.doc_id))])
             for s in sizes}
    assert all(r.subroot == trees[r.row.source] for r in found)
    root = plain_root([trees[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert {r.folded for r in found} == {r.root for r in found} == {root}
    assert found[0].row.root == f"text {found[0].row.doc_id}" or found[0].row.doc_id is None


def test_an_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], "source string, doc_id long, digest string")
    assert manifest.prove(none).count() == 0


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(None, "é"), ("-", "é"), ("", "é")], "a string, b string")
    found = [r[0] for r in df.select(manifest.row_digest([F.col("a"), F.col("b")])).collect()]
    assert found == [sha("-2:é"), sha("1:-2:é"), sha("0:2:é")]
