"""Token ids of a tokenizer that lower-cases text and never joins words across white space.

A text's ids are then the ids of its words in a row.  Each task remembers the ids of the
words it has met.  Unseen words are gathered for a whole batch and encoded in one call of a
byte-pair encoder that holds the same merges: the ids of such a vocabulary follow the order
of its merges, so they serve as merge ranks.  Words that need Unicode normalisation, and
very long ones, go through the tokenizer itself.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
import regex

from clinicflow.llm.common import task_model

#: Remembered words of a task; a batch that begins beyond this starts the table anew.
MAX_WORDS = 300_000

#: Longer words are encoded by the tokenizer itself.
LONG_WORD = 64

#: Letters below this one are already in composed form.
FIRST_UNCOMPOSED = "\u0250"

WORD_END = "</w>"

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def split_words(text: str) -> list[str]:
    """The text between white space, as the tokenizer sees it.

    Python also splits at the separators U+001C to U+001F, which are signs to the tokenizer.
    """
    if any(sign in text for sign in _SEPARATORS):
        return regex.findall(r"\P{White_Space}+", text)
    return text.split()


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _encoder(vocabulary: dict[str, int]):
    """An encoder of pieces that each end with a zero byte, and of line feeds between words."""
    import tiktoken

    letters = _byte_letters()
    ranks = {}
    for token, rank in vocabulary.items():
        ends = token.endswith(WORD_END) and token != WORD_END
        stem = token.removesuffix(WORD_END) if ends else token
        if all(letter in letters for letter in stem):
            ranks[bytes(letters[letter] for letter in stem) + b"\0" * ends] = rank
    return tiktoken.Encoding("words", pat_str="[^\\x00\\n]+\\x00|\\n", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Number of each word met so far; its ids lie in one array, from starts to starts + sizes."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_str(tokenizer)
        self.whole.encode_special_tokens = True
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        self.encoder = _encoder(vocabulary)
        self.line_feed = vocabulary["\u010a"]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.unseen: list[str] = []
        self.pool, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, "int64"), np.empty(0, "int64")

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.unseen.append(word)
        return number

    def _encode_unseen(self) -> None:
        words, self.unseen = self.unseen, []
        plain = [len(w) < LONG_WORD and "\0" not in w and (w.isascii() or max(w) < FIRST_UNCOMPOSED) for w in words]
        lines = "\n".join([w if ok else "" for w, ok in zip(words, plain, strict=True)]) + "\n"
        found = self.encoder.encode_to_numpy(_PIECES.sub("\\g<0>\0", lines.lower())).astype("<u4")
        ends = np.flatnonzero(found == self.line_feed)
        parts = np.split(found, ends + 1)[:-1] if not all(plain) else None
        if parts is None:
            sizes = np.diff(ends, prepend=-1) - 1
            ids = np.delete(found, ends)
        else:
            parts = [
                part[:-1] if ok else np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4")
                for part, word, ok in zip(parts, words, plain, strict=True)
            ]
            sizes, ids = np.fromiter(map(len, parts), "int64", len(parts)), np.concatenate(parts)
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: Sequence[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id after each, and where each text ends."""
        if len(self) > MAX_WORDS:
            self.forget()
        words = [split_words(text) for text in texts]
        counts = np.fromiter(map(len, words), "int64", len(words))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), "int64", counts.sum())
        if self.unseen:
            self._encode_unseen()
        sizes = self.sizes[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[numbers] - after[:-1], sizes) + np.arange(after[-1])
        ends = after[np.cumsum(counts)]
        return np.insert(self.pool[places], ends, end_id), ends + np.arange(1, len(texts) + 1)


def word_ids(tokenizer: str) -> WordIds:
    """The task's table for a tokenizer, given as its JSON text."""
    return task_model(("words", tokenizer), lambda: WordIds(tokenizer))
