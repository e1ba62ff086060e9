"""The training-data operators against brute-force versions and exact round trips.

All texts, chats and urls here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.encoder import check_supported, encode_texts, shared_bpe
from adpulse.llm.exact_dedup import exact_duplicates, update_groups
from adpulse.llm.forest import nearest
from adpulse.llm.language import grams, identify, profiles
from adpulse.llm.lattice import Lattice, blocks_of, score_texts
from adpulse.llm.near_dedup import near_duplicates
from adpulse.llm.packing import pack, plan_slots
from adpulse.llm.passages import remove_repeats
from adpulse.llm.tool_chat import link_tool_calls
from adpulse.llm.transducer import encode_and_decode, look_up, minimal_automaton
from adpulse.llm.url_rules import judge_urls
from corpus_pipeline import in_a_known_language

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, kept string, digest string"  # two names that operators use themselves


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeilmnorst"), rng.integers(1, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and long texts, copies, near copies and repeated rows."""
    base = prose(1, 300)
    texts = [None, "", " ", base, base.replace(" ", "\n", 3), base + " more", "x " + base, prose(2, 5000), "a" * 30_000,
             "word", "Word", "é中 　 <|endoftext|>\x00", prose(3, 40) + base[:400], "12 34 !"]
    rows = [(i, t, "en" if i % 2 else None, None, "d") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[1], (None, "no id " + base[:250], None, "k", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_equal_those_of_the_tokenizer():
    import pyarrow as pa

    with open(TOKENIZER, "rb") as file:
        bpe = shared_bpe(file.read())
    rng = np.random.default_rng(5)
    parts = ["a", "bé", " ", "  ", "\n", "'s", "1", "!", "　", "\x1c", "<|endoftext|>", " the"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)] + [" " * 5000 + "x"]
    reference = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, encode_texts(bpe, pa.array(texts)), strict=True):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids).decode() == text


def test_packing_places_every_piece_without_gaps(docs, none):
    rows = pack(docs, TOKENIZER, size=512).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc, text, *_ in odd_rows():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 512 if len(ids) > 512 else len(ids)
        cuts = sorted({0, *range(first, len(ids), 512)})
        want.update((doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(ids)], strict=True)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert pack(none, TOKENIZER).count() == 0


def test_plan_equals_best_fit_one_by_one():
    lengths = np.random.default_rng(1).integers(1, 101, 3000).tolist()
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - length)
    slots = plan_slots(dict(Counter(lengths)), 100)
    assert max(s[3] + (s[2] - s[1]) // s[4] for s in slots) + 1 == len(rooms)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/x", "allow"), ("b.org", "/x", "block")]
    urls = [None, "", "no scheme", "http://NET/", "http://a.net/en/1?q", "http://x.a.net/e", "https://xnet/", "http://net", "http://a.b.org/xy#z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("net", "/", "net/", "block"),
        4: ("a.net", "/en/1", "a.net/en/", "allow"), 5: ("x.a.net", "/e", "net/", "block"), 6: ("xnet", "/", None, "allow"),
        7: ("net", "", None, "allow"), 8: ("a.b.org", "/xy", "b.org/x", "block")}


def test_tool_calls_are_ordered_checked_and_linked(spark):
    def call(name, args, i):
        return {"id": i, "name": name, "arguments": args}

    calls = [call("sum", {"b": {"$result": "2"}, "a": 1}, "1"), call("sum", {"a": 2}, "2"), call("sum", {"a": "x", "c": 1}, "3"),
             call("sum", {"a": {"$result": "5"}}, "4"), call("sum", {"a": {"$result": "4"}}, "5"), call("none", {}, "6")]
    result = json.dumps({"content": {"z": 1, "y": [1.50]}, "tool_call_id": "1"})
    rows = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", json.dumps({"tool_calls": calls}), None), (1, 2, "tool", result, None),
            (1, 3, "tool", json.dumps({"tool_call_id": "9", "content": "lost"}), None), (None, None, None, None, None), (1, 4, "assistant", "{broken", None)]
    tools = spark.createDataFrame([("sum", "a", "number", True), ("sum", "b", "number", False)], "tool string, name string, type string, required boolean")
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, status string")
    linked = link_tool_calls(messages, tools).collect()
    found = {r.call_id: (r.level, r.status, r.problems) for r in linked if r.call_id}
    assert found == {"1": (1, "ok", []), "2": (0, "no_result", []), "3": (0, "invalid", ["mistyped a", "unexpected c"]),
                     "4": (None, "cyclic", []), "5": (None, "cyclic", []), "6": (0, "invalid", ["unknown_tool"]), "9": (None, "orphan_result", [])}
    message = next(r.message for r in linked if r.call_id == "1")
    assert '"arguments":{"a":1,"b":{"$result":"2"}}' in message and '"result":{"y":[1.5],"z":1}' in message
    assert sum(r.status == "plain" for r in linked) == 3


def test_tool_messages_without_an_id_are_kept(spark):
    """The chat is made up, with broken and plain tool messages."""
    call = json.dumps({"tool_calls": [{"name": "sum", "arguments": {}}]})
    told = ["done", "{broken", json.dumps({"content": 1}), None]
    rows = [(1, 0, "assistant", call), *((1, i + 1, "tool", t) for i, t in enumerate(told)), (None, 9, "tool", json.dumps({"tool_call_id": "1", "content": 2}))]
    tools = spark.createDataFrame([("sum", "a", "number", False)], "tool string, name string, type string, required boolean")
    linked = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()
    assert {r.turn: r.status for r in linked} == {0: "unlinkable", **dict.fromkeys([1, 2, 3, 4, 9], "orphan_result")}
    assert sorted(json.loads(r.message)["content"] or "" for r in linked if r.turn in (1, 2, 3, 4)) == sorted(t or "" for t in told)


def test_lattice_adds_up_all_segmentations():
    tokens = {0: b"a", 1: b"b", 2: b"ab", 3: b"ba"}
    weight = np.log10([0.4, 0.3, 0.2, 0.1])
    found = Lattice(tokens, weight).score([b"aba", b"b", b"abc"])
    assert np.allclose(10 ** found, [0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1, 0.3, 0])
    long = Lattice({0: b"-", 1: b"-" * 40}, np.log10([0.1, 0.5])).score([b"-" * 40])
    assert np.allclose(10 ** long, 0.5)


def test_text_scores(docs, none):
    found = score_texts(docs, F.col("doc_id") % 3 != 0, TOKENIZER).collect()
    words = [(d, (t or "").encode().lower().split() + [None]) for d, t, *_ in odd_rows()]
    counts = Counter(w for d, ws in words if d is not None and d % 3 for w in ws)
    total = sum(counts.values())
    base = sorted((d is None, d or 0, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6)) for d, ws in words)
    assert sorted((r.doc_id is None, r.doc_id or 0, round(r.base_score, 6)) for r in found) == base
    assert all(r.train_tokens == total and -math.inf < r.score < 0 for r in found)
    assert score_texts(none, F.lit(True), TOKENIZER).count() == 0


def test_texts_are_scored_in_blocks_of_bounded_size(spark):
    """Blocks follow the order of the rows, whatever their ids are."""
    import pyarrow as pa

    batch = pa.record_batch({"text": [None, "aaaa", "bbbbbb", "c", "d" * 30, "", "ee"]})
    assert [b.num_rows for b in blocks_of(batch, 10)] == [3, 1, 1, 2]
    rows = [(i, prose(i, 20)) for i in range(50)] + [(10**15, "far off"), (None, "no id")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    few, many = ({r.doc_id: (r.n_tokens, round(r.base_score, 6), round(r.score, 6)) for r in score_texts(texts, F.lit(True), TOKENIZER, size).collect()}
                 for size in (1 << 20, 300))
    assert len(few) == 52 and few == many


def test_languages(spark, docs, none):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    known = profiles(labelled)
    texts = spark.createDataFrame([(1, "the dog and the cat"), (2, "die Katze und der Hund"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify(texts, known).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert identify(docs, known).count() == len(odd_rows())
    assert {r.lang_pred for r in identify(docs, profiles(none)).collect()} == {"und"}


def test_documents_stay_where_no_language_is_named(spark):
    texts = spark.createDataFrame([(1, "the cat", None), (2, "12 !", None), (3, None, None), (4, "\u4e2d", None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in in_a_known_language(spark, texts, "").collect()} == {1: "und", 4: "und"}
    named = texts.union(spark.createDataFrame([(5, "the dog", "en")], texts.schema))
    assert {r.doc_id: r.lang for r in in_a_known_language(spark, named, "").collect()} == {1: "en", 4: "und", 5: "en"}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, none, weak):
    """Also with a digest that many different texts share, which full comparison has to tell apart."""
    found = exact_duplicates(docs, lambda text: F.lit("same")) if weak else exact_duplicates(docs)
    groups: dict[str, list] = {}
    for doc, text, *_ in odd_rows():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc)
    want = Counter((d, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for d in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found.collect()) == want
    assert exact_duplicates(none).count() == 0


def test_exact_copies_meet_earlier_batches(spark, scratch):
    schema = "doc_id long, stored_in string, digest string"
    for batch, size in (([(5, "f", "x"), (6, "f", "y")], 1), ([(2, "g", "x")], 2)):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(f"{scratch}/digests")
        groups = {r.digest: (r["first"].doc_id, r.group_size) for r in update_groups(spark, f"{scratch}/digests", f"{scratch}/state").collect()}
        assert groups == {"x": (min(b[0] for b in batch), size), "y": (6, 1)}


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 8)).round(1).tolist()
    vectors[7] = vectors[40]
    rows = [*enumerate(vectors), (400, None), (401, [0.0] * 8), (402, [math.nan] * 8), (403, [None] * 8), (404, [1.0]), (None, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(frame, F.col("vec_id") % 20 == 0, candidates=1200, part_rows=200).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 400, 20):
        order = [i for i in np.lexsort((np.arange(400), -(unit @ unit[query]).round(12))) if i != query][:5]
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(got) == 5
        hits += len({*order} & {*got})
    assert hits >= 90
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_however_many_rows_there_are(spark):
    """Few candidates and small parts, and vectors without near neighbours."""
    vectors = np.random.default_rng(3).normal(size=(4000, 16))
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(frame, F.col("vec_id") % 100 == 0, candidates=400, part_rows=500).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = {(q, int(i)) for q in range(0, 4000, 100) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found) == 200 and len(found & want) >= 196


def test_neighbours_among_repeated_rows_and_near_copies(spark):
    """Repeated rows and ids take no neighbour's place, and a near copy is found in whichever slice it lies."""
    vectors = np.random.default_rng(4).normal(size=(600, 12))
    vectors[300:] = vectors[:300] + 0.01
    rows = [*enumerate(vectors.tolist())]
    frame = spark.createDataFrame([*rows, *rows[:50], *rows[:50], *[(301, (-vectors[1]).tolist())] * 40], "vec_id long, embedding array<double>")
    found = nearest(frame, F.col("vec_id") < 30, candidates=50, part_rows=100).collect()
    assert {(r.query_id, r.vec_id) for r in found if r["rank"] == 1} == {(i, i + 300) for i in range(30)}
    assert Counter(r.query_id for r in found) == {i: 5 for i in range(30)}
    assert len({(r.query_id, r.vec_id) for r in found}) == 150


def test_only_known_kinds_of_tokenizers_are_accepted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        spec = json.load(file)
    check_supported(spec)
    for change in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {"type": "Whitespace"}}, {"pre_tokenizer": None},
                   {"model": spec["model"] | {"type": "Unigram"}}, {"model": spec["model"] | {"ignore_merges": True}},
                   {"model": spec["model"] | {"merges": spec["model"]["merges"][::-1]}}):
        with pytest.raises(ValueError):
            check_supported(spec | change)


def test_vowel_signs_stay_within_their_words():
    word = "हिन्दी"  # six code points, three of them marks
    assert len(grams(word)) == 6 + 7 + 6
    assert not len(grams("\u0301 12"))


@pytest.mark.parametrize("together", [50_000, 1])
def test_repeated_passages(docs, none, together):
    """Also where no two surroundings of an anchor may be sorted together."""
    size = 60
    texts = [(t or "").encode() for _, t, *_ in odd_rows()]
    starts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for t in texts:
        covered = np.zeros(len(t) + size, bool)
        for i in range(len(t) - size + 1):
            if starts[t[i:i + size]] > 1:
                covered[i:i + size] = True
        want[bytes(np.frombuffer(t, np.uint8)[~covered[:len(t)]])] += 1
    found = remove_repeats(docs, size=size, anchor=30, together=together)
    assert Counter(bytes(r.kept) for r in found.collect()) == want
    assert remove_repeats(none).count() == 0


def test_near_copies(docs, none):
    sets = {}
    for doc, text, *_ in odd_rows():
        words = (text or "").encode().lower().split()
        sets.setdefault(doc, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = {d: d for d in sets if d is not None}
    for _ in least:
        for a in least:
            for b in least:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates(docs).collect()}
    assert found == {d: (least.get(d), len(s)) for d, s in sets.items()}
    assert near_duplicates(none).count() == 0


def test_lexicon_and_digests(docs, none):
    import pyarrow as pa

    words = sorted({b"tap", b"taps", b"top", b"tops", b"a", "é".encode()})
    arcs = minimal_automaton(words)
    assert len({*arcs[:, 0] // 256, *arcs[:, 1]}) == 6  # the endings of tap and top are shared
    asked = pa.array(["tap", "taps", "to", "topsy", "a", "é", "", "zz"])
    assert look_up(arcs, asked).tolist() == [words.index(b"tap"), words.index(b"taps"), -1, -1, 0, words.index("é".encode()), -1, -1]
    reference = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc, text, *_ in odd_rows():
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids, "<u4")
        want[doc, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in encode_and_decode(docs, TOKENIZER, lexicon_words=50).collect()) == want
    assert encode_and_decode(none, TOKENIZER).count() == 0
