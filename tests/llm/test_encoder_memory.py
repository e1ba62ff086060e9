"""Encoding a large batch of texts takes bounded memory."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa

from adpulse.llm.encoder import encode_texts, shared_bpe


def test_large_batches_take_little_memory():
    # Texts made up for the test: 32 MB in one batch.
    texts = pa.array([" ".join(f"w{i % 5000}" for i in range(start, start + 20_000)) for start in range(270)])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        bpe = shared_bpe(file.read())
    tracemalloc.start()
    texts_seen = sum(len(ids) > 0 for ids in encode_texts(bpe, texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts_seen == len(texts)
    assert peak < 25e6
