"""Byte-pair token ids of whole batches, encoding each distinct word only once."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken

from hydrocast.llm.hashing import byte_tokens, prefix_sums, window_hashes

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's end-of-document token, where a tokenizer takes it for one.
END_OF_TEXT = (b"<|endoftext|>", 50256)
MOST_KNOWN = 500_000
BATCH_BYTES = 1_000_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _cuts(text: np.ndarray) -> np.ndarray:
    """Positions of spaces and line feeds that follow a visible character.

    The pattern always starts a new piece there, whatever came before, so the parts between cuts
    can be encoded on their own. A visible character is printable ASCII or a letter of U+00C0-U+00FF.
    """
    visible = (text > 0x20) & (text < 0x7F)
    visible[1:] |= text[:-1] == 0xC3
    gap = (text == 0x20) | (text == 0x0A)
    return np.flatnonzero(gap[1:] & visible[:-1]) + 1


class BatchEncoder:
    """Token ids for lists of UTF-8 texts; keeps the ids of words seen before, up to a bound."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of words
        self.slots = np.zeros(0, np.int64)  # and where their ids begin and end
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        new = [self.encoding.encode_ordinary(w.decode("utf-8", "replace")) for w in words]
        slots = np.arange(len(new)) + len(self.bounds) - 1
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in new]))
        self.ids = np.append(self.ids, np.array([i for x in new for i in x], np.uint32))
        known = np.append(self.known, hashes)
        order = np.argsort(known, kind="stable")
        self.known, self.slots = known[order], np.append(self.slots, slots)[order]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        raw = b"".join(texts)
        if not raw:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(self.known) > MOST_KNOWN:
            self._forget()
        ends = np.cumsum([len(t) for t in texts])
        is_cut = np.zeros(len(raw) + 1, bool)
        is_cut[0] = is_cut[ends] = is_cut[_cuts(np.frombuffer(raw, np.uint8))] = True
        cuts = np.flatnonzero(is_cut)
        hashes = window_hashes(prefix_sums(byte_tokens(raw)), cuts[:-1], cuts[1:])
        distinct, first, part = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            first = first[new]
            self._learn(distinct[new], [raw[a:b] for a, b in zip(cuts[first].tolist(), cuts[first + 1].tolist(), strict=True)])
            at = np.searchsorted(self.known, distinct)
        slot = self.slots[at][part]
        counts = self.bounds[slot + 1] - self.bounds[slot]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.bounds[slot] - before[:-1], counts)]
        return ids, np.diff(before[np.searchsorted(cuts, ends)], prepend=0)


_encoders: dict[str, BatchEncoder] = {}


def encode_texts(texts: Sequence[bytes | None], vocabulary: str, end_id: int,
                 special: tuple[bytes, int] | None = None) -> Iterator[np.ndarray]:
    """Per text, its ids followed by ``end_id``; a null text counts as empty.

    ``special`` is a text that is one token wherever it occurs, and its id; by default all text is ordinary.
    """
    parts = [(text or b"").split(special[0]) if special else [text or b""] for text in texts]
    encoded = _encode([part for of_text in parts for part in of_text], vocabulary)
    for of_text in parts:
        ids = [next(encoded)]
        for _ in of_text[1:]:
            ids += [np.array([special[1]], np.uint32), next(encoded)]
        yield np.concatenate([*ids, np.array([end_id], np.uint32)])


def _encode(texts: list[bytes], vocabulary: str) -> Iterator[np.ndarray]:
    encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, BatchEncoder(vocabulary))
    batch: list[bytes] = []
    held = 0
    for i, text in enumerate(texts):
        batch.append(text)
        held += len(batch[-1])
        if held >= BATCH_BYTES or i == len(texts) - 1:
            ids, counts = encoder.encode(batch)
            yield from np.split(ids, np.cumsum(counts)[:-1])
            batch, held = [], 0
