"""Fill-in-the-middle: texts cut in three and put in another order, so that a model learns to fill gaps.

A text is a row of units: a run of ASCII letters, or any other single character.  Two draws from the
document's id say after which units the prefix and the middle end.  To find these places without splitting
a whole text into units, a rolling hash divides it into chunks where its content says so.  Texts that share
passages hence share chunks, and a chunk is counted once as long as it stays in the task's cache.  A
chunk's summary says how many units begin in it, and whether a run of letters crosses its borders, so the sums
of summaries lead to the chunk that holds a cut; only that one is read unit by unit.
(The two orders follow M. Bavarian et al., Efficient Training of Language Models to Fill in the Middle, 2022.)
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Chunks have 512 bytes on average, and these at least and at most.
_SHORTEST, _LONGEST, _BITS = 128, 4096, 9
_CACHED_CHUNKS = 20_000

_FACTOR = 0x9E3779B1
_MIXED = ((np.arange(1, 257, dtype=np.uint64) * 0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a character after its first
#: Letters become "a", the first bytes of all other characters ".".
_KINDS = bytes(97 if b in _LETTERS else 46 for b in range(256))
_UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z][\x80-\xbf]*")


def chunks(text: bytes) -> list[bytes]:
    """The text in pieces that end where the 16 bytes before say so, never inside a character."""
    if len(text) <= _SHORTEST:
        return [text] if text else []
    rolled, factor = _MIXED[np.frombuffer(text, np.uint8)], _FACTOR
    for step in (1, 2, 4, 8):
        rolled = rolled[:-step] * np.uint32(factor) + rolled[step:]
        factor = factor * factor & 0xFFFFFFFF
    start, out = 0, []
    for cut in [*(np.flatnonzero(rolled >> np.uint32(32 - _BITS) == 0) + 16).tolist(), len(text)]:
        while cut - start > _LONGEST:
            start = _cut(text, start, start + _LONGEST, out)
        if cut - start >= _SHORTEST or cut == len(text):
            start = _cut(text, start, cut, out)
    return out


def _cut(text: bytes, start: int, end: int, out: list[bytes]) -> int:
    """Add the piece up to ``end``, or up to the character that lies across it, and return where it ends."""
    while end - start > 4 and text[end:end + 1] and text[end] & 0xC0 == 0x80:
        end -= 1
    out.append(text[start:end])
    return end


class Summary(NamedTuple):
    """What a chunk adds to the text before it."""

    units: int
    chars: int
    letter_first: bool
    letter_last: bool


@lru_cache(_CACHED_CHUNKS)
def summary(chunk: bytes) -> Summary:
    """The chunk's summary; the cache compares whole chunks, not only their hashes."""
    kinds = chunk.translate(_KINDS, _FOLLOWING)
    return Summary(kinds.count(b".") + len(kinds.replace(b".", b" ").split()), len(kinds), kinds[:1] == b"a", kinds[-1:] == b"a")


class Units:
    """The units of a text, found through its chunks."""

    def __init__(self, text: bytes):
        self.chunks = chunks(text)
        found = [summary(c) for c in self.chunks]
        self.joined = [b.letter_first and a.letter_last for a, b in zip([Summary(0, 0, False, False), *found], found)]
        self.before = [0, *accumulate(s.units - j for s, j in zip(found, self.joined))]  # units that begin before each chunk
        self.chars = [0, *accumulate(s.chars for s in found)]
        self.bytes = [0, *accumulate(map(len, self.chunks))]

    def __len__(self) -> int:
        return self.before[-1]

    def end_of(self, n: int) -> tuple[int, int]:
        """Where the first ``n`` units end, in bytes and in characters."""
        if n == len(self):
            return self.bytes[-1], self.chars[-1]
        at = int(np.searchsorted(self.before, n, "right")) - 1  # the chunk in which the next unit begins
        chunk = self.chunks[at]
        inside = next(islice(_UNIT.finditer(chunk), n - self.before[at] + self.joined[at], None)).start()
        return self.bytes[at] + inside, self.chars[at] + len(chunk[:inside].translate(None, _FOLLOWING))


def rearranged(text: bytes, draws: tuple[int, int, int, int], plain_percent: int, spm_percent: int) -> tuple:
    """(units, form, characters of the prefix, characters of the middle, the text in its new order)."""
    units = Units(text)
    n = len(units)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    (a, left), (b, right) = (units.end_of(k) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    if draws[3] % 100 < spm_percent:
        return n, "spm", left, right - left, b"".join((SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]))
    return n, "psm", left, right - left, b"".join((PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]))


def transformed(key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """A text rearranged for training: struct (n, form, prefix_chars, middle_chars, output).

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, the text as it is: so stay
    ``plain_percent`` of all texts, empty ones and those that hold one of the three marks.  ``spm_percent`` of the others
    are spm.  ``n`` counts units.  Seed and id decide, so equal rows give equal results; a NULL id
    counts as an empty one and a NULL text as an empty text.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def apply(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for k, t in zip(keys, texts):
            digest = sha256(f"{seed}:{k}".encode()).digest()
            draws = tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
            n, form, left, middle, output = rearranged(t, draws, plain_percent, spm_percent)
            rows.append((n, form, left, middle, output.decode("utf-8", "replace")))
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
    return apply(F.coalesce(F.col(key).cast("string"), F.lit("")), text_bytes(text))


def restored(output: Column, form: Column) -> Column:
    """The text that ``transformed`` rearranged."""
    p, s, m = (mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE))
    middle, rest = F.substring_index(output, m, -1), F.substring_index(output, m, 1)

    def halves(second: str) -> tuple[Column, Column]:
        return F.substr(F.substring_index(rest, second, 1), F.lit(len(p) + 1)), F.substring_index(rest, second, -1)

    (prefix, suffix), (last, first) = halves(s), halves(p)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(first, middle, last)).otherwise(output)
