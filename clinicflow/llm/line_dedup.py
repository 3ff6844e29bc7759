"""Removal of lines that many documents share.

Lines are compared by a key: the line without ASCII white space at its ends and with
A-Z in lower case.  Keys of at least MIN_CHARS code points that at least MIN_DOCS
documents hold lose all their lines, except in the largest doc_id that holds them.
Only 128-bit digests of keys are shuffled and counted; texts move once, to meet the
positions of their dropped lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.common import small_batches, table

MIN_CHARS = 20
MIN_DOCS = 3

_ENDS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """The line stripped of ASCII white space, A-Z lower-cased."""
    return line.strip(_ENDS).lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def line_digests(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line with a long enough key: doc_id, mark, position, and the key's digest in two halves."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owners, positions, digests = [], [], []
            for owner, text in enumerate(batch["text"].to_pylist()):
                for at, line in enumerate((text or "").encode().split(b"\n")):
                    key = line_key(line)
                    if _long_enough(key, min_chars):
                        owners.append(owner)
                        positions.append(at)
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            owners = pa.array(owners, pa.int32())
            yield pa.record_batch(
                [batch["doc_id"].take(owners), batch["mark"].take(owners), pa.array(positions, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                ["doc_id", "mark", "position", "high", "low"],
            )

    return _marked(docs).mapInArrow(explode, "doc_id long, mark long, position int, high long, low long")


def _marked(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text, which tells documents with the same id or none apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sizes, dropped, kept = [], [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist(), strict=True):
            text = text or ""
            if gone:
                lines, gone = text.split("\n"), set(gone)
                sizes.append(len(lines))
                dropped.append(len(gone))
                kept.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
            else:
                sizes.append(text.count("\n") + 1)
                dropped.append(0)
                kept.append(text)
        yield pa.record_batch(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "text"],
        )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """One row per document: doc_id, n_lines before dropping, n_dropped and the text that stays.

    A null text is one empty line.  Repeated rows of one doc_id and text are one document.
    Different texts are different documents, also where they share a doc_id or have none; of
    those that share the largest doc_id of a line, one keeps it.  A missing id is the smallest.
    A document whose lines all go keeps an empty text.
    """
    lines = line_digests(docs, min_chars)
    document = F.struct("doc_id", "mark")
    shared = (
        lines.groupBy("high", "low")
        .agg(F.count_distinct(document).alias("documents"), F.max(document).alias("last"))
        .filter(F.col("documents") >= min_docs)
        .drop("documents")
    )
    gone = (
        lines.join(shared, ["high", "low"])
        .filter(~document.eqNullSafe(F.col("last")))
        .groupBy(F.col("doc_id").alias("line_doc"), F.col("mark").alias("line_mark"))
        .agg(F.collect_set("position").alias("gone"))
    )
    return (
        _marked(docs)
        .join(gone, F.col("doc_id").eqNullSafe(F.col("line_doc")) & (F.col("mark") == F.col("line_mark")), "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(_without_lines, "doc_id long, n_lines long, n_dropped long, text string")
    )


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of the remaining text of every document."""
    return drop_shared_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
