"""Whole texts to token ids with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np
from tokenizers import Tokenizer

MAX_KNOWN_WORDS = 1_000_000
SEEN_CELLS = 1 << 24


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids, without adding special tokens.

    A byte-level BPE tokenizer splits a text before words and line feeds, whatever stands around
    them.  Texts whose white space is only single spaces and line feeds between words are put
    together from words that were encoded before; new words are encoded in one go, one to a line.
    Most words never come back, so a word's ids are kept from the second call on that has to encode it.
    All other texts, and all texts of other kinds of tokenizers, are encoded as they are.  The string of
    one of the tokenizer's added tokens, such as an end mark, is that token wherever a text has it.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)
        self.added = [token["content"] for token in model.get("added_tokens") or []]
        split = model.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not model.get("normalizer")
        )
        self.line_feed = self._ids("\n")
        self.known: dict[str, bytes] = {}
        self.seen = bytearray(SEEN_CELLS)  # 1 where a word with this hash was encoded before

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        new = list(words)
        ids = self._ids("\n".join(new))
        ends = 4 * np.append(np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_feed, "<u4")), len(ids) // 4)
        at, learned = 0, {}
        for word, end in zip(new, ends.tolist()):
            learned[word] = ids[at:end]
            at = end + 4
            cell = hash(word) % SEEN_CELLS
            if self.seen[cell]:
                self.known[word] = learned[word]
            self.seen[cell] = 1
        return learned

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        self.known["\n"] = self.line_feed
        words = [split_words(t) if self.by_word and not any(a in t for a in self.added) else None for t in texts]
        parts = [list(map(self.known.get, ws or ())) for ws in words]
        missing = [list(compress(range(len(ps)), map(not_, ps))) for ps in parts]
        new = {ws[i] for ws, places in zip(words, missing) for i in places}
        learned = self._learn(new) if new else {}
        for text, ws, ps, places in zip(texts, words, parts, missing):
            for i in places:
                ps[i] = learned[ws[i]]
            yield self._ids(text) if ws is None else b"".join(ps)


def split_words(text: str) -> list[str] | None:
    """Words with the space before them, and line feeds; None if there is any other white space."""
    words = text.split()
    if not words or sum(map(len, words)) + len(words) - 1 != len(text) or text.count(" ") + text.count("\n") != len(words) - 1:
        return None
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if "\0" not in text else None


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer; a Python worker keeps it, with the words it knows, for its later tasks."""
    return TextEncoder(definition)
