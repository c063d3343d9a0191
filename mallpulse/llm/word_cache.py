"""Encoding texts word by word, each distinct word once per worker.

Tokenizers treat the words between single spaces independently, so a text's tokens are its
words' tokens in order. Words repeat far more often than they are new; the cache turns most of
the work into dictionary lookups. It is emptied when full, so its memory is bounded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

CACHE_WORDS = 700_000

#: A word and the marks after it, which byte-level tokenizers split off. An apostrophe may belong to the word.
LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
#: Byte-level vocabularies write the bytes that have no visible character as those from 256 on.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class WordCache:
    """Values of words, computed in batches by ``encode`` and remembered up to a bound."""

    def __init__(self, encode: Callable[[list[str]], Iterable], size: int = CACHE_WORDS):
        self.encode, self.size, self.known = encode, size, {}

    def look_up(self, texts: list[list[str]]) -> Callable[[str], object]:
        """A lookup that knows every word of ``texts`` (lists of words)."""
        new = set().union(*texts).difference(self.known)
        if new and len(self.known) + len(new) > self.size:
            self.known = {}
            new = set().union(*texts)
        if new:
            words = list(new)
            self.known.update(zip(words, self.encode(words), strict=True))
        return self.known.__getitem__


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function from whole texts to token ids for a tokenizer file of the ``tokenizers`` library.

    The ids are unsigned 32-bit integers in bytes, which join fast and spare Python's memory
    manager from walking through hundreds of thousands of small lists.

    The file's tokenizer must drop white space and end words at it, so that texts can be cut at
    spaces and line ends, and be a byte-level one that lower-cases. No special tokens are added.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = tokenizer.model

    # Plain Latin words need no normalising or splitting beyond lower case and closing marks, which
    # is most of the library's work, so they go straight to its merge model.
    merged = lru_cache(CACHE_WORDS // 4)(
        lambda word: packed(t.id for t in model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))))

    def encode_words(words: list[str]) -> list[bytes]:
        plain = [LATIN_WORD.fullmatch(word) for word in words]
        others = tokenizer.encode_batch_fast([w for w, m in zip(words, plain, strict=True) if not m], add_special_tokens=False)
        rest = (packed(e.ids) for e in others)
        return [merged(m[1].lower()) + (merged(m[2]) if m[2] else b"") if m else next(rest) for m in plain]

    cache = WordCache(encode_words)

    def encode(texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        ids_of = cache.look_up(words)
        return [b"".join(map(ids_of, each)) for each in words]

    return encode


def by_bytes(texts: list[str], limit: int) -> Iterable[slice]:
    """Slices of consecutive texts of about ``limit`` characters, at least one text each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
