"""The corpus pipeline as a whole, and operators against plain versions of the same results.

All texts, chats and urls are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adpulse.llm.language import UNKNOWN, grams, held_out, identify, profiles
from adpulse.llm.lattice import LONGEST, Lattice
from adpulse.llm.tool_chat import link_tool_calls
from adpulse.llm.transducer import LONGEST as LEXICON_LONGEST
from adpulse.llm.transducer import frequent_words
from adpulse.llm.url_rules import judge_urls
from corpus_pipeline import STAGES, run

OWN = ["score", "text_sha256", "kept", "spans", "row_key", "text_key", "n_bytes", "n_removed", "n_spans", "lang_pred", "document"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_pipeline_keeps_columns_and_clean_documents(spark, scratch):
    """Every stage keeps the corpus's own columns, whatever their names, and drops only what it is for."""
    rng = random.Random(5)
    clean = [sentence(rng, 120) for _ in range(12)]
    shared = sentence(rng, 60)
    texts = {i: t for i, t in enumerate(clean)} | {
        20: clean[0].replace(" ", "\n"), 21: clean[1] + " end", 22: "1234 !", 23: shared + " " + sentence(rng, 90), 24: sentence(rng, 90) + " " + shared}
    rows = [(i, t, "en" if i % 3 else None, "web", len(t), *[f"{name} {i}" for name in OWN]) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in OWN)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = set(texts)
    for (name, apply), gone in zip(STAGES[:-1], ({22}, {20}, {21}, set()), strict=True):
        docs = apply(spark, docs, scratch)
        left -= gone
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", "), name
        found = {r.doc_id: r for r in docs.collect()}
        assert set(found) == left, name
        assert all(r[c] == f"{c} {i}" for i, r in found.items() for c in OWN), name
    assert all(found[i].text == t for i, t in enumerate(clean))
    assert not any(shared in found[i].text for i in (23, 24)) and found[23].n_chars == len(found[23].text)
    packed = run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left


def test_every_message_of_a_chat_is_kept(spark):
    """With several results for a call, text beside calls, and messages that are no JSON."""
    rng = random.Random(2)
    rows, marks = [], []

    def mark() -> str:
        marks.append(f"text-{len(marks)}")
        return marks[-1]

    for conv in range(12):
        ids = []
        for turn in range(12):
            kind = rng.choice(["user", "said", "calls", "both", "result", "result", "text result"])
            if kind in ("calls", "both"):
                calls = [{"id": f"c{conv}-{turn}-{i}", "name": "f", "arguments": {"q": mark()}} for i in range(2)]
                ids += [c["id"] for c in calls]
                text = json.dumps({"tool_calls": calls} | ({"content": mark()} if kind == "both" else {}))
                rows.append((conv, turn, "assistant", text))
            elif kind == "result":
                for _ in range(rng.randint(1, 3)):
                    rows.append((conv, turn, "tool", json.dumps({"tool_call_id": rng.choice([*ids, "none"]), "content": mark()})))
            else:
                rows.append((conv, turn, {"user": "user", "said": "assistant"}.get(kind, "tool"), mark()))
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    linked = link_tool_calls(chats, spark.createDataFrame([("f", "q", "string", True)], "tool string, name string, type string, required boolean")).collect()
    found = Counter(m for r in linked for m in marks if f'"{m}"' in r.message)
    assert found == Counter(marks)
    assert {r.status for r in linked} >= {"plain", "ok", "further_result", "orphan_result"}


def test_thousands_of_url_rules_equal_a_plain_search(spark):
    """Enough rules and urls to need several levels of filters."""
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 3)))
    path = lambda: "/" + "".join(rng.choice("xyz/") for _ in range(rng.randint(0, 4)))
    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(5000)}
    urls = [(i, host(), path()) for i in range(6000)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, h, p in urls], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(
        pages, spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")).collect()}
    for i, h, p in urls:
        labels = h.split(".")
        keys = [(".".join(labels[k:]), p[:n]) for k in range(len(labels)) for n in range(len(p) + 1)]
        fits = {h + p: rules[h, p] for h, p in keys if (h, p) in rules} or {None: "allow"}
        assert found[i] in fits.items() and len(found[i][0] or "") == max(len(rule or "") for rule in fits)


def test_languages_equal_a_plain_ranking(spark):
    rng = random.Random(4)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    rows = [(i, "".join(rng.choice(alphabets[lang] + " ") for _ in range(rng.randint(5, 300))), lang) for i in range(60) for lang in [rng.choice(list(alphabets))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    size = 300
    ranked = {}
    for lang in alphabets:
        counts = Counter(int(g) for _, text, own in rows if own == lang for g in grams(text))
        order = sorted(counts, key=lambda g: (-counts[g], g if g < 2**63 else g - 2**64))
        ranked[lang] = {g: i for i, g in enumerate(order[:size])}
    known = profiles(docs)
    assert {lang: [int(g) for g in known[lang][:size]] for lang in known} == {lang: list(r) for lang, r in ranked.items()}
    for row in identify(docs, known).collect():
        counts = Counter(int(g) for g in grams(row.text))
        top = sorted(counts, key=lambda g: (-counts[g], g))[:size]
        distance = {lang: sum(abs(r[g] - i) if g in r else size for i, g in enumerate(top)) for lang, r in ranked.items()}
        assert row.lang_pred == (min(distance, key=lambda lang: (distance[lang], lang)) if counts else UNKNOWN)


@pytest.mark.parametrize("folds", [4, 7])
def test_held_out_rows_follow_the_checksum(spark, folds):
    found = spark.range(200).select("id", held_out("id", folds).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % folds == 2) for r in found)


def test_long_words_cost_no_more_than_their_length(spark):
    """Words of many lengths step together with the same result as alone; very long ones are cut."""
    import numpy as np

    lattice = Lattice({0: b"a", 1: b"b", 2: b"ab", 3: b"bba"}, np.log10([0.4, 0.3, 0.2, 0.1]))
    rng = random.Random(6)
    words = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 60))) for _ in range(300)] + [b"ab" * 700]
    together = lattice.score(words)
    assert together == pytest.approx([lattice.score([w])[0] for w in words])
    assert together[-1] == pytest.approx(lattice.score([words[-1][:LONGEST]])[0] + lattice.score([words[-1][LONGEST:]])[0])
    texts = spark.createDataFrame([("中" * 100 + " word",), ("word",)], "text string")
    assert LEXICON_LONGEST < 300 and frequent_words(texts, 10) == ["word"]
