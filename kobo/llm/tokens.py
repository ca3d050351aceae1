"""Encode text with a tokenizer file, fast where words repeat."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words whose ids a worker remembers; longer ones than LONG bytes are rare and not kept.
REMEMBERED, LONG = 1_000_000, 64


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_text(path: str | None) -> str:
    """The tokenizer file's contents, to be sent to the workers."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def id_bytes(text: str, *more: int) -> int:
    """Bytes that hold every id of the tokenizer file ``text`` and the ids ``more``: 2 or 4."""
    tokenizer = Tokenizer.from_str(text)
    highest = max([*tokenizer.get_vocab(with_added_tokens=True).values(), *more])
    return 2 if highest < 1 << 16 else 4


#: What may follow a word; it is encoded apart, since the words are many and the marks few.
MARKS = b".,;:!?"


class Encoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space encodes a text word by word, and most words have been
    seen before. Whether a tokenizer does so, also for marks after words, and whether plain
    words can go straight to its model is tried out once; others get every text whole.
    """

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        parts = ["a", "b", ",", "it", "'s", "4", "?!", "over", "qz"]
        whole = self._ids(["a b,\tit's\n4?! over QZ", *parts])
        self.by_word = whole[0] == b"".join(whole[1:])
        self.plain = all(self._plain(w.encode()) == ids for w, ids in zip(parts, whole[1:]) if w.isalpha())
        # A special token may hold capitals or need its own match, so such texts go in whole.
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, word: bytes) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.decode())])

    def _learn(self, words: set[bytes]) -> None:
        """Adds words to the known ones. Bytes are letters only if they are ASCII letters."""
        marked = [(w, c, w[len(c):]) for w in words if (c := w.rstrip(MARKS)) != w and c[-1:].isalnum()]
        bare = words.difference(w for w, _, _ in marked).union(*[(c, m) for _, c, m in marked])
        hard = []
        for word in bare:
            if word in self.known:
                continue
            if self.plain and word.isalpha():
                self.known[word] = self._plain(word)
            else:
                hard.append(word)
        self.known.update(zip(hard, self._ids([w.decode() for w in hard])))
        self.known.update([(w, self.known[c] + self.known[m]) for w, c, m in marked])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for raw in texts.cast(pa.large_binary()).to_pylist():
            folded = (raw or b"").lower()
            if not self.by_word or any(s in folded for s in self.special):
                yield self._ids([(raw or b"").decode()])[0]
                continue
            words = folded.split()
            new = {w for w in words if w not in self.known}
            self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for word in new:
                if len(word) > LONG:
                    self.known.pop(word, None)
                    self.known.pop(word.rstrip(MARKS), None)


@lru_cache(maxsize=1)
def encoder(text: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(text)
