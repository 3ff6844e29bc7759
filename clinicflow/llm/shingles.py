"""Hashed word shingles of texts, their corpus-wide weights and consistent samples of them.

Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case.
Spaces and punctuation of any script end a word, and in scripts that put no spaces between
words each character is one.  A shingle is SHINGLE_WORDS words in a row; a shorter text is one shingle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

#: Counters for document frequencies.  A counter's error is a fixed small share of all
#: documents, about the shingles of a document divided by SLOTS.
SLOTS = 1 << 16

#: Share of the documents below which a shingle counts as fully distinctive.
RARE = 0.01

#: Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, Tai, kana and Han.
_UNSPACED = re.compile(
    "[\u0e01-\u0e3a\u0e40-\u0e4e\u0e80-\u0ecf\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3\u1950-\u19cf\u1a20-\u1a7f"
    "\u3005-\u3007\u3041-\u309f\u30a1-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ef\uaa60-\uaadf\uf900-\ufaff"
    "\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]"
)

_SPAN = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_SPREAD, _HALF, _TOP = np.uint64(0xD6E8FEB86659FD93), np.uint64(32), np.uint64(48)
_STEP = np.float32(1 / 65536)


def _powers(factor: int) -> np.ndarray:
    out = np.full(_SPAN, factor, "uint64")
    out[0] = 1
    return np.multiply.accumulate(out)


_FOLD = np.zeros(256, "uint8")
for _code in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _FOLD[_code] = _code
_FOLD[65:91] = np.arange(97, 123)
_BASES = _powers(_BASE)[1 : SHINGLE_WORDS + 1]
_FORWARD, _BACK = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _HALF)) * _SPREAD
    x ^= x >> _HALF
    x *= _SPREAD
    x ^= x >> _HALF
    return x


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, in order, and where each word starts.

    The text is read in spans that end between words, so a word's hash doesn't depend on
    its place.  Only a word longer than a span is cut, every _SPAN bytes from its start.
    """
    codes = np.frombuffer(text, "uint8")
    hashes, starts, at = [], [], 0
    while at < len(codes):
        span = _FOLD[codes[at : at + _SPAN]]
        if at + _SPAN < len(codes):
            stops = np.flatnonzero(span[-256:] == 0)
            if len(stops):
                span = span[: len(span) - min(256, len(span)) + stops[-1] + 1]
            elif len(stops := np.flatnonzero(span == 0)):
                span = span[: stops[-1] + 1]
        sums = np.zeros(len(span) + 1, "uint64")
        np.multiply(span, _FORWARD[: len(span)], out=sums[1:])
        np.cumsum(sums, out=sums)
        inside = np.zeros(len(span) + 2, "int8")
        np.not_equal(span, 0, out=inside[1:-1].view("bool"))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        hashes.append((sums[last] - sums[first]) * _BACK[first])
        starts.append(first + at)
        at += len(span)
    if not hashes:
        return np.zeros(0, "uint64"), np.zeros(0, "int64")
    return mix(np.concatenate(hashes)), np.concatenate(starts)


class _Spacing(dict):
    """What stands for a character, by its code, so that ASCII spaces part all words."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        if unicodedata.category(character)[0] in "PZ" or character in "\x85\u200b":
            found = " "
        else:
            found = f" {character} " if _UNSPACED.match(character) else character
        self[code] = found
        return found


_SPACING = _Spacing()


@lru_cache(maxsize=1)
def _respaced() -> re.Pattern:
    """Runs of characters that _SPACING may change; those above U+FFFF are left to it alone."""
    changed = "".join(c for c in map(chr, range(128, 1 << 16)) if _SPACING[ord(c)] != c)
    return re.compile(f"[{changed}\U00010000-\U0010ffff]+")


def _spaced(text: str) -> str:
    """The text with ASCII spaces between all its words."""
    return text if text.isascii() else _respaced().sub(lambda run: run[0].translate(_SPACING), text)


def text_words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text; short texts are hashed together."""
    for group in _together(texts):
        ends = np.cumsum([len(t) + 1 for t in group])
        words, starts = word_hashes(b"\n".join(group))
        yield from np.split(words, np.searchsorted(starts, ends[:-1]))


def _together(texts: list[str | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(_spaced(text or "").encode())
        size += len(group[-1])
        if size > _SPAN // 2:
            yield group
            group, size = [], 0
    if group:
        yield group


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, and how often each occurs."""
    if not len(words):
        return words, np.zeros(0, "int64")
    if len(words) < size:
        words = np.concatenate([words, np.zeros(size - len(words), "uint64")])
    joined = words[: len(words) - size + 1] * _BASES[0]
    for at in range(1, size):
        joined += words[at : at + len(joined)] * _BASES[at]
    joined = mix(joined)
    joined.sort()
    new = np.ones(len(joined) + 1, "bool")
    np.not_equal(joined[1:], joined[:-1], out=new[1:-1])
    first = np.flatnonzero(new)
    return joined[first[:-1]], np.diff(first)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _TOP).astype("int64")


def distinctiveness(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency of each slot, scaled to run from 1 (everywhere) to 2 (rare)."""
    share = np.clip(frequencies / max(1, documents), RARE, 1)
    return (1 + np.log(share) / np.log(RARE)).astype("float32")


def weights(hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Term frequency times inverse document frequency."""
    return counts * idf[slots(hashes)]


@lru_cache(maxsize=1)
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution at 65,536 even steps, and their logarithms."""
    grid = np.concatenate([np.geomspace(1e-4, 1, 200_000, endpoint=False), np.linspace(1, 30, 200_000)])
    values = np.interp((np.arange(65536) + 0.5) / 65536, 1 - np.exp(-grid) * (1 + grid), grid)
    return values.astype("float32"), np.log(values).astype("float32")


@lru_cache(maxsize=4)
def _seeds(samples: int) -> np.ndarray:
    return mix(np.arange(1, samples + 1, dtype="uint64") * np.uint64(_BASE))[:, None]


def consistent_samples(hashes: np.ndarray, weight: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted sampling: a 64-bit mark for each of the samples.

    Two texts have the same mark in a sample with a probability of their weighted Jaccard
    similarity.  Each sample picks the shingle with the least log(c) - r * (t - beta + 1),
    where t = floor(log(weight) / r + beta), r and c follow Gamma(2, 1), beta is uniform, and
    all three come from the hash of shingle and sample.
    """
    quantiles, logs = _gamma()
    level = np.log(weight).astype("float32")
    best = np.full(samples, np.inf, "float32")
    marks = np.zeros(samples, "uint64")
    every = np.arange(samples)
    for start in range(0, len(hashes), 512):
        part = hashes[start : start + 512]
        random = part[None, :] ^ _seeds(samples)
        random *= _SPREAD
        random ^= random >> _HALF
        random *= _SPREAD
        fields = random.view("uint16").reshape(samples, -1, 4)
        r = quantiles.take(fields[:, :, 1].astype("intp"))
        beta = fields[:, :, 2] * _STEP
        t = level[start : start + 512] / r
        t += beta
        np.floor(t, out=t)
        score = t - beta
        score += 1
        score *= r
        np.subtract(logs.take(fields[:, :, 3].astype("intp")), score, out=score)
        at = score.argmin(1)
        least = score[every, at]
        better = least < best
        best[better] = least[better]
        marks[better] = mix(part[at] + t[every, at].astype("int64").astype("uint64"))[better]
    return marks


def occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles with repeats told apart, so that weights by count become plain sets."""
    again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(hashes, counts) + again.astype("uint64")


def plain_samples(members: np.ndarray, samples: int) -> np.ndarray:
    """Min-hashing: two sets have the same mark in a sample with a probability of their Jaccard similarity."""
    marks = np.full(samples, np.iinfo("uint64").max, "uint64")
    for start in range(0, len(members), 512):
        random = members[None, start : start + 512] ^ _seeds(samples)
        random *= _SPREAD
        random ^= random >> _HALF
        random *= _SPREAD
        np.minimum(marks, random.min(1), out=marks)
    return marks
