"""Exact byte-level BPE ids of whole texts, a batch of texts at a time.

The split pattern of byte-level BPE never joins a white-space character to what
stands before it, unless that is white space too. A text can therefore be cut
before every single space between other characters, and the ids of the parts
follow each other unchanged. Most parts repeat, so each batch encodes its
distinct parts once and gathers the ids of the texts from them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from adpulse.llm.staging import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's White_Space characters, which \s stands for in the pattern.
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
PART = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def check_supported(spec: dict) -> None:
    """Refuse tokenizer files whose ids this module would not reproduce.

    Only byte-level BPE with its standard split pattern is supported, without
    normalisation, and with token ids in the order of the merges.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    if (model.get("type"), split.get("type")) != ("BPE", "ByteLevel") or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("only byte-level BPE tokenizers with the standard split pattern are supported")
    if spec.get("normalizer") or not plain:
        raise ValueError("tokenizers that normalise text or alter the merges are not supported")
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if any(a >= b for a, b in pairwise(merged)):
        raise ValueError("the tokenizer's ids are not in the order of its merges")


class ByteBpe:
    """The vocabulary of one tokenizer file with its exact merges."""

    def __init__(self, config: bytes):
        self.config = config
        spec = json.loads(config)
        check_supported(spec)
        of = byte_alphabet()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.ids = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=self.ids, special_tokens=self.special)
        self.tokens = {i: token for token, i in self.ids.items()} | {i: c.encode() for c, i in self.special.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        ends = "|".join(f"{a}[{re.escape(SPACES)}]{b}" for a, b in (("^", ""), ("", "$")))
        self.unsafe = "|".join(["^$", ends, *map(re.escape, self.special)])
        self.split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

    def encode_one(self, text: str) -> np.ndarray:
        """Ids of any text, also with white space in a row or special tokens."""
        found = [np.empty(0, np.uint32)]
        for i, piece in enumerate(self.split_special.split(text) if self.split_special else [text]):
            if i % 2:
                found.append(np.array([self.special[piece]], np.uint32))
            else:
                found += [self._run(p) for p in PART.findall(piece)]
        return np.concatenate(found)

    def _run(self, part: str) -> np.ndarray:
        if len(part) - len(part.lstrip(SPACES)) < 1000:
            return self.bpe.encode_to_numpy(part, disallowed_special=())
        # The fast library's pattern overflows its stack on long white space.
        return np.array(self.reference.encode(part, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def reference(self) -> Tokenizer:
        return Tokenizer.from_str(self.config.decode())

    def encode_spaced(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each part with one space before it, all in a row, and the number of ids of each."""
        if not parts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        ids = self.bpe.encode_to_numpy(" " + " ".join(parts), disallowed_special=())
        ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        bounds = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        return ids, np.diff(bounds, prepend=0)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def shared_bpe(config: bytes) -> ByteBpe:
    """One vocabulary for all tasks of a Python worker."""
    return ByteBpe(config)


Learn = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def encode_texts(bpe: ByteBpe, texts: pa.Array, spaced: Learn | None = None) -> Iterator[np.ndarray]:
    """Ids of each text; null counts as empty. ``spaced`` may replace ``bpe.encode_spaced``.

    A few megabytes of text are encoded at a time, and only their ids are held.
    """
    texts = pc.fill_null(texts, "")
    for start, length in slices(texts):
        yield from _encode_slice(bpe, texts.slice(start, length), spaced or bpe.encode_spaced)


def _encode_slice(bpe: ByteBpe, texts: pa.Array, spaced: Learn) -> list[np.ndarray]:
    split = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(counts) - counts
    coded = split.flatten().dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    unsafe = pc.match_substring_regex(coded.dictionary, bpe.unsafe).to_numpy(zero_copy_only=False)
    plain = ~np.logical_or.reduceat(unsafe[which], first)
    used = np.zeros(len(unsafe), bool)
    used[which] = True
    safe = np.flatnonzero(used & ~unsafe)
    ids, sizes = spaced(coded.dictionary.take(pa.array(safe)).to_pylist())
    # The first part of a text has no space before it.
    heads = [bpe.bpe.encode_to_numpy(h, disallowed_special=()) if ok else ids[:0]
             for h, ok in zip(coded.dictionary.take(pa.array(which[first])).to_pylist(), plain, strict=True)]
    length = np.zeros(len(unsafe) + len(heads), np.int64)
    length[safe] = sizes
    length[len(unsafe):] = [len(h) for h in heads]
    which[first] = len(unsafe) + np.arange(len(heads))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                     pa.array(np.concatenate([ids, *heads])))
    flat = lists.take(pa.array(which)).flatten().to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(np.add.reduceat(length[which], first))])
    return [flat[a:b] if ok else bpe.encode_one(texts[i].as_py())
            for i, (a, b, ok) in enumerate(zip(bounds[:-1], bounds[1:], plain, strict=True))]
