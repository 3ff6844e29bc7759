"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

A token sequence is the BPE encoding of its bytes exactly when each adjacent pair of
tokens encodes to itself, so the merge ranks define a nondeterministic transducer:
read bytes along a token's spelling, then step to the next token if the pair is
compatible.  Tracking every live reading at once makes it deterministic.  States and
transitions are compiled the first time a text needs them.

Every start of a text has one encoding, so each transition outputs the last token of the
text read so far: of the tokens that end here, the one compatible with the last token at
its own start.  A state holds only what the live readings have spelt, so there are never
more states than starts of tokens.  The tokens of a piece are read off backwards from its
end, or, within a long piece, from the latest point that all live readings share.

Decoding runs over token ids in blocks with an incremental UTF-8 decoder, which
carries an unfinished character from one block to the next.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.common import small_batches, table, widened

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Contractions, words, numbers, other signs and white space; \s is spelled out because
#: Python also counts the separators U+001C to U+001F as white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Remembered pairs of tokens and pieces; beyond these the tables start anew.
MAX_PAIRS = 400_000
MAX_PIECES = 600_000

#: Bytes of a piece between two looks for tokens that are certain.
LOOKAHEAD = 1024

DECODE_BLOCK = 8192

#: Parts at one end of a token: bytes, rank at birth, rank at their own merge.
Edge = tuple[tuple[bytes, int, int], ...]

#: The next state, the longer tokens that may end here with where they start from, and the shortest one.
Step = tuple[int, tuple[tuple[int, int], ...], int]

#: Above every token id; NO_TOKEN stands before the first token.
PAIR = 1 << 24
NO_TOKEN = PAIR - 1

_NEVER = 1 << 60
_BYTES = [bytes((b,)) for b in range(256)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in content.splitlines() if x)}


class _Compatible(dict):
    """Whether two tokens can follow each other, by first token * PAIR + second, found on first use."""

    def __init__(self, decide: Callable[[int, int], bool]) -> None:
        super().__init__()
        self.decide = decide

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        found = self[pair] = self.decide(*divmod(pair, PAIR))
        return found


class Transducer:
    """Encodes bytes to token ids; transitions are compiled on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        # Token, if it is one, and whether longer tokens start so, for each start of a token.
        longer = {token[:size] for token in ranks for size in range(1, len(token))}
        self.spelt = {start: (ranks.get(start), start in longer) for start in longer | ranks.keys()}
        self.left_edge = lru_cache(maxsize=40_000)(self._left_edge)
        self.right_edge = lru_cache(maxsize=40_000)(self._right_edge)
        self.compatible = _Compatible(self._compatible)
        # What each live reading has spelt of its next token, longest first.  A state's number is a
        # multiple of 256, so that number + byte is a transition.
        self.readings: list[tuple[bytes, ...]] = [()]
        self.numbers: dict[tuple[bytes, ...], int] = {(): 0}
        self.steps: dict[int, Step] = {}

    def _merges(self, content: bytes) -> dict[tuple[int, int], int]:
        """Start and end of each part that arises when content is merged, and the part's rank.

        The adjacent pair of lowest rank is merged first, of equal ones the leftmost.
        Single bytes have rank -1.
        """
        ranks, cuts = self.ranks, list(range(len(content) + 1))
        arisen = {(i, i + 1): -1 for i in range(len(content))}
        while len(cuts) > 2:
            found = [(ranks.get(content[a:b], _NEVER), i) for i, (a, b) in enumerate(zip(cuts, cuts[2:]))]
            rank, at = min(found)
            if rank == _NEVER:
                break
            arisen[cuts[at], cuts[at + 2]] = rank
            del cuts[at + 1]
        return arisen

    def _edge(self, token: int, right: bool) -> Edge:
        """Parts that lie at one end of a token in turn: bytes, rank at birth, rank at their own merge."""
        content = self.spelling[token]
        size = len(content)
        parts = [(content[a:b], r) for (a, b), r in self._merges(content).items() if (b == size if right else a == 0)]
        return tuple((part, born, end) for (part, born), end in zip(parts, [*(r for _, r in parts[1:]), _NEVER], strict=True))

    def _left_edge(self, token: int) -> Edge | None:
        """Parts at the start of a token; None if its bytes don't merge to the token."""
        parts = self._edge(token, False)
        return parts if parts[-1][0] == self.spelling[token] else None

    def _right_edge(self, token: int) -> Edge:
        """Parts at the end of a token that longer tokens start with; no others can merge with what follows."""
        return tuple(part for part in self._edge(token, True) if self.spelt[part[0]][1])

    def _compatible(self, first: int, second: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged together.

        They don't if a part at the end of the first and one at the start of the second
        can merge while both exist.
        """
        right = self.left_edge(second)
        if right is None:
            return False
        ranks = self.ranks
        for a, a_born, a_end in self.right_edge(first) if first != NO_TOKEN else ():
            for b, b_born, b_end in right:
                rank = ranks.get(a + b)
                if rank is not None:
                    when = max(rank, a_born, b_born)
                    if when < a_end and when <= b_end:
                        return False
        return True

    def _compile(self, state: int, byte: int) -> Step:
        """Follow all readings by one byte, and one that starts here."""
        tail, following, ending = _BYTES[byte], [], []
        for part in (*self.readings[state >> 8], b""):
            longer = part + tail
            token, goes_on = self.spelt.get(longer, (None, False))
            if goes_on:
                following.append(longer)
            if token is not None:
                ending.append((-len(longer), token))
        key = tuple(following)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.readings) << 8
            self.readings.append(key)
        # Tokens that their own bytes don't merge to never fit.  One of the others always does, so
        # the last needs no look.
        ending = [(back, token) for back, token in ending if self.left_edge(token) is not None]
        step = self.steps[state + byte] = (number, tuple(ending[:-1]), ending[-1][1])
        return step

    def _back(self, trail: list[int], end: int) -> list[int]:
        """Tokens up to an end within a trail, which holds the last token before each byte and at its end."""
        out, sizes = [], self.sizes
        while end:
            token = trail[end]
            out.append(token)
            end -= sizes[token]
        out.reverse()
        return out

    def _agreed(self, trail: list[int], state: int) -> int:
        """The latest end of a token that the encodings of all live readings share."""
        at = len(trail) - 1
        ends = {at, *(at - len(part) for part in self.readings[state >> 8])}
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(latest - self.sizes[trail[latest]])
        return ends.pop()

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece; a piece that is a token itself stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        out: list[int] = []
        trail = [NO_TOKEN]
        state, step_of, compatible = 0, self.steps.get, self.compatible
        for start in range(0, len(piece), LOOKAHEAD):
            if start:
                agreed = self._agreed(trail, state)
                out += self._back(trail, agreed)
                del trail[:agreed]
            for byte in piece[start : start + LOOKAHEAD]:
                state, longer, token = step_of(state + byte) or self._compile(state, byte)
                for back, other in longer:
                    if compatible[trail[back] * PAIR + other]:
                        token = other
                        break
                trail.append(token)
        return (*out, *self._back(trail, len(trail) - 1))


class _Pieces(dict):
    """Token ids by piece, computed on first use."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.transducer.encode(piece.encode())
        if len(piece) < 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, content: bytes) -> None:
        self.transducer = Transducer(read_ranks(content))
        self.pieces = _Pieces(self.transducer)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def decode_blocks(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of successive blocks of ids; characters may span blocks."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for block in ids:
            yield decoder.decode(b"".join(map(self.transducer.spelling.__getitem__, block)))
        yield decoder.decode(b"", final=True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.decode_blocks(ids[i : i + DECODE_BLOCK] for i in range(0, len(ids), DECODE_BLOCK)))


@lru_cache(maxsize=1)
def _coder(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of a text column and the text that those ids decode to.

    ranks is the content of a rank file.  Null and empty texts give no ids.  All other
    columns are kept as they are; columns named as the two new ones are replaced.
    """
    kept = docs.drop(ids, decoded)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        gc.disable()  # the tables have no cycles, and each collection would walk them all
        try:
            for batch in small_batches(batches, 2 << 20):
                encoded = [coder.encode(t or "") for t in batch[text].to_pylist()]
                columns = [pa.array(encoded, pa.list_(pa.int32())), pa.array(map(coder.decode, encoded), pa.string())]
                yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, ids, decoded])
        finally:
            gc.enable()

    return kept.mapInArrow(encode, widened(kept, f"`{ids}` array<int>, `{decoded}` string"))


def query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()
    return encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
