"""Packing of whole documents into as few sequences as possible, by exact complements.

Only the number of pieces of each length matters for a packing, and there are no more
lengths than tokens in a sequence.  So all documents are planned together, on a table of
counts that never grows:

1. Taking the lengths from long to short, the gap that a piece leaves is looked up among
   single lengths, sums of two and sums of three.  A combination that fills it exactly is
   used as often as its rarest length allows.
2. What no combination completes is packed by best fit, longest first.

The plan then says, for the n-th piece of a length, which sequence it goes to and where.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.common import checkpointed, table, widened
from clinicflow.llm.ordered_runs import with_running
from clinicflow.llm.packing import read_tokenizer, token_pieces

SEQUENCE_TOKENS = 4096

#: Ranks of a length's pieces lie below this.
_RANKS = 1 << 48


def whole_pieces(tokens: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces: it is cut only where it is longer than a sequence."""
    full, rest = divmod(tokens, most)
    return [most] * full + [rest] * (rest > 0)


class _Combinations:
    """Which lengths, one to three, add up to a sum, given how many pieces of each are left.

    For each sum the index keeps its best pair and how often it was available when last looked up.
    Pieces are only taken away, so that number is never too small and is refreshed on use.
    """

    def __init__(self, left: np.ndarray) -> None:
        self.left = left
        self.pairs = np.zeros(len(left), "int64")
        self.available = np.zeros(len(left), "int64")
        for total in range(2, len(left)):
            self._refresh(total)

    def _refresh(self, total: int) -> None:
        half = total // 2
        times = np.minimum(self.left[1 : half + 1], self.left[total - half : total][::-1])
        if total % 2 == 0:
            times[-1] = self.left[half] // 2
        best = int(times.argmax())
        self.pairs[total], self.available[total] = best + 1, times[best]

    def times(self, parts: list[int]) -> int:
        """How many sequences can be made of these lengths."""
        return min(int(self.left[length]) // n for length, n in Counter(parts).items())

    def completing(self, length: int, gap: int) -> list[int] | None:
        """Lengths that fill the gap beside a piece, as few as possible."""
        if gap == 0:
            return []
        if self.times([length, gap]):
            return [gap]
        if gap > 1:
            self._refresh(gap)
            pair = [int(self.pairs[gap]), gap - int(self.pairs[gap])]
            if self.available[gap] and self.times([length, *pair]):
                return pair
        firsts = np.minimum(self.left[1 : max(1, gap - 1)], self.available[2:gap][::-1])
        while len(firsts) and firsts.max() > 0:
            first = int(firsts.argmax()) + 1
            rest = gap - first
            before = self.available[rest]
            self._refresh(rest)
            if self.available[rest] == before:
                parts = [first, int(self.pairs[rest]), rest - int(self.pairs[rest])]
                if self.times([length, *parts]):
                    return parts
                firsts[first - 1] = 0
            else:
                firsts[first - 1] = min(self.left[first], self.available[rest])
        return None


def plan(counts: np.ndarray, most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go; counts[n] is the number of pieces of n tokens.

    A row (length, rank, sequence, offset) says that the pieces of a length from that rank on lie
    in successive sequences from the given one, at that offset, until the next row takes over.
    Several pieces of one length in a sequence have a row each.
    """
    left, used = counts.astype("int64"), np.zeros(most + 1, "int64")
    rows: list[tuple[int, int, int, int]] = []
    sequences = 0

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        rows.append((length, int(used[length]), sequence, offset))
        used[length] += times
        left[length] -= times

    combinations = _Combinations(left)
    for length in range(most, 0, -1):
        while left[length] and (parts := combinations.completing(length, most - length)) is not None:
            parts, offset = [length, *parts], 0
            times = combinations.times(parts)
            for part in parts:
                put(part, times, sequences, offset)
                offset += part
            sequences += times

    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            room = min((r for r, bins in rooms.items() if r >= length and bins), default=most)
            each = min(room // length, int(left[length]))
            if not rooms[room]:
                rooms[room].append((sequences, int(left[length]) // each))
                sequences += int(left[length]) // each
            first, bins = rooms[room].pop()
            filled = min(bins, int(left[length]) // each)
            for i in range(each):
                put(length, filled, first, most - room + i * length)
            rooms[room - each * length].append((first, filled))
            if bins > filled:
                rooms[room].append((first + filled, bins - filled))
    return np.array(sorted(rows), "int64").reshape(-1, 4)


def pack_whole(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents; one row per piece.

    Returns doc_id, piece, start, length, ids_crc32, doc_tokens, sequence_id and offset.  Null
    texts are empty and hold the end id alone.  Repeated rows are packed as often as they occur.
    An empty table gives no rows; columns other than doc_id and text are ignored.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, whole_pieces))
    ranked = with_running(pieces, ["length"], ["doc_id", "start"])
    counts = np.zeros(SEQUENCE_TOKENS + 1, "int64")
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    shared = docs.sparkSession.sparkContext.broadcast(plan(counts))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = shared.value.T
        starts = lengths * _RANKS + ranks
        for batch in batches:
            rank = batch["place"].to_numpy() - 1
            row = np.searchsorted(starts, batch["length"].to_numpy() * _RANKS + rank, "right") - 1
            sequence = pa.array(sequences[row] + rank - ranks[row])
            kept = [batch[name] for name in out.names[:-2]]
            yield pa.record_batch([*kept, sequence, pa.array(offsets[row])], out.names)

    out = widened(pieces, "sequence_id long, offset long")
    return ranked.mapInArrow(place, out)


def query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of whole documents."""
    return pack_whole(table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_dir)).drop("doc_tokens")
