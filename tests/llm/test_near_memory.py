"""Describing texts for the near-duplicate search takes bounded memory."""

from __future__ import annotations

import tracemalloc

from adpulse.llm.near_dedup import WordHashes, shingles


def test_words_of_many_texts_take_little_memory():
    # Texts made up for the test, without any common word.
    texts = [b" ".join(b"w%d" % i for i in range(start, start + 1000)) for start in range(0, 400_000, 1000)]
    hashes = WordHashes()
    tracemalloc.start()
    for text in texts:
        shingles(text, 5, hashes)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 20_000_000
    assert (shingles(texts[0], 5, hashes) == shingles(texts[0], 5, WordHashes())).all()
