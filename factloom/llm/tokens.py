"""Tokenizing whole documents inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache

from tokenizers import Tokenizer


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte that isn't printable in Latin-1 as the next free letter from U+0100."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that lower-case, split letters from punctuation and drop white
    space, the ids of a text are those of its words one after the other, so
    repeated words come from a cache.  The cache has two generations: when the
    younger holds ``cache_chars`` characters it replaces the older, and words
    still in use move back to the younger.  With ``plain_text``, the names of special
    tokens are text like any other.
    """

    def __init__(self, path: str, cache_chars: int = 2_000_000, plain_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_text
        self.cache_chars = cache_chars
        self.size = 0
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        young = self.young
        new = {word for word in words if word not in young}
        if new:
            self._learn(new)
        ids = b"".join([young[word] for word in words])
        if self.size > self.cache_chars:
            self.old, self.young, self.size = young, {}, 0
        return ids

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the younger generation.

        A word of Latin letters has the ids of its lower-case form, and one that a full
        stop or comma follows also those of the mark.  Such words skip the tokenizer's
        splitting and go to its model; all others go to the tokenizer as they are.
        """
        young, old = self.young, self.old
        stems = {}
        for word in words:
            if word in old:
                young[word] = old[word]
            else:
                stem, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
                stems[word] = (stem.lower(), mark) if stem.isalpha() and max(stem) < "\u0100" else (word, "")
            self.size += len(word)
        parts = {part for pair in stems.values() for part in pair}
        ids = {part: young[part] if part in young else old.get(part) for part in parts}
        fresh = [part for part in parts if ids[part] is None]
        tokenize = self.tokenizer.model.tokenize
        other = []
        for part in fresh:
            if part.isalpha() and max(part) < "\u0100":
                ids[part] = b"".join([token.id.to_bytes(4, "little") for token in tokenize(part.encode().decode("latin-1").translate(BYTE_LETTERS))])
            else:
                other.append(part)
        for part, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            ids[part] = b"".join([i.to_bytes(4, "little") for i in found.ids])
        for word, (stem, mark) in stems.items():
            young[stem] = ids[stem]
            young[word] = ids[stem] + ids[mark]


@lru_cache(maxsize=2)
def word_encoder(path: str, plain_text: bool = False) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, plain_text=plain_text)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
