"""Packing of tokenized documents into training sequences of equal length.

Every document becomes its token ids and an end id, cut into pieces: full sequences,
and a tail that is halved once where it is long, because small pieces fill gaps better.
The pieces of a random group of documents are then packed together, longest first, each
into the first sequence with room for it.  A tournament tree over the free room of all
sequences finds that one in logarithmic time.  Groups are independent tasks of bounded size.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.common import small_batches, table, widened
from clinicflow.llm.word_ids import word_ids

TOKENIZER_FILE = "word_bpe_49k.json"

SEQUENCE_TOKENS = 2048
END_ID = 1

#: Documents that are packed together.
GROUP_DOCS = 8192

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32())]
    + [(name, pa.int64()) for name in ("start", "length", "ids_crc32", "doc_tokens")]
    + [("label", pa.string())]
)


def cuts(tokens: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces: full ones, then the tail, halved if over half a sequence."""
    full, tail = divmod(tokens, most)
    half = most // 2
    return [most] * full + ([half, tail - half] if tail > half else [tail] if tail else [])


def token_pieces(
    docs: DataFrame, tokenizer: str, cut: Callable[[int], list[int]] = cuts, end_id: int = END_ID, label: Column | None = None
) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and doc_tokens.

    tokenizer is the JSON text of the tokenizer; cut gives the lengths of the pieces of a
    document of so many tokens.  A null text is empty and gives one piece that holds the
    end id alone.  With a label, a text value of each document, its pieces carry it too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        for batch in small_batches(batches):
            ids, ends = words.encode([text or "" for text in batch["text"].to_pylist()], end_id)
            rows, first = [], 0
            for doc_id, name, end in zip(batch["doc_id"].to_pylist(), batch["label"].to_pylist(), ends.tolist(), strict=True):
                start = 0
                for piece, size in enumerate(cut(end - first)):
                    checksum = zlib.crc32(ids[first + start : first + start + size])
                    rows.append((doc_id, piece, start, size, checksum, end - first, name))
                    start += size
                first = end
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECES.types, strict=True)]
            yield pa.record_batch(columns, _PIECES)

    labels = F.lit(None) if label is None else label
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), labels.cast("string").alias("label")
    )
    pieces = texts.mapInArrow(
        read, "doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long, label string"
    )
    return pieces.drop("label") if label is None else pieces


def first_fit(lengths: Iterable[int], most: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, in the given order, by first fit.

    room is a tournament tree: a leaf is a sequence's free room, an inner node the
    larger of its two children, so the leftmost sequence with room is one walk down.
    """
    lengths = list(lengths)
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [most] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(most - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces as token_pieces gives them.

    Pieces are dealt into the given number of groups by a hash of their document's id and
    content, so that equal input gives equal sequences and documents without an id spread
    out.  Offsets in a sequence have no gaps.  Pieces with different labels share no sequence.
    """
    labelled = "label" in pieces.columns
    columns = [*pieces.columns, "sequence_id", "offset"]

    def fill(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        packed, first = [], int(key[0]) << 32
        for _, part in rows.groupby("label", dropna=False) if labelled else [(None, rows)]:
            bins, offsets = first_fit(part["length"].tolist(), most)
            packed.append(part.assign(sequence_id=first + np.array(bins, "int64"), offset=offsets))
            first += max(bins) + 1
        return pd.concat(packed)[columns]

    schema = widened(pieces, "sequence_id long, offset long")
    place = F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens")
    return pieces.groupBy(F.pmod(place, F.lit(groups)).alias("group")).applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer: str, group_docs: int = GROUP_DOCS, label: Column | None = None) -> DataFrame:
    """Cut and pack all documents; one row per piece.

    A sequence is padded to SEQUENCE_TOKENS unless its length is a power of two.  An
    empty table gives no rows.  With a label, documents are packed apart by its value;
    columns other than doc_id and text are ignored.
    """
    return pack(token_pieces(docs, tokenizer, label=label).drop("piece"), docs.count() // group_docs + 1)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_dir))
