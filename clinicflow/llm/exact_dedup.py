"""Exact duplicate removal with compressed radix tries over whole texts.

Two texts are equal when they are identical after every run of ASCII white space
has been replaced by one space; null counts as the empty text.  Each task first
merges its own copies in a trie, so a text that fills a third of the corpus leaves
every task as one row.  What remains is dealt out by length and content hash, and
the task that receives a text inserts its full bytes into a trie whose terminal
nodes hold the smallest document id and the number of rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.common import only_keys, row_key, small_batches, table, widened

#: Bytes of text that a trie may hold before its largest subtrees are handed on.
TRIE_BYTES = 48 << 20

_SPACES = re.compile(rb"[\x20\x09-\x0D]+")
_PARTIAL = "length long, digest binary, content binary, doc_id long, copies long"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes of the text with each run of ASCII white space as one space."""
    return _SPACES.sub(b" ", (text or "").encode())


class _Node:
    __slots__ = ("children", "copies", "label", "owner")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0


class PatriciaTrie:
    """Radix trie over byte strings; terminals hold the smallest id and a row count."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.held = 0

    def add(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(child.label) + 200
                node = child
                break
            if not key.startswith(child.label, at):
                child = self._split(node, child, _common(child.label, key, at))
            at += len(child.label)
            node = child
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner
        node.copies += copies

    def _split(self, parent: _Node, child: _Node, size: int) -> _Node:
        upper = _Node(child.label[:size])
        child.label = child.label[size:]
        upper.children[child.label[0]] = child
        parent.children[upper.label[0]] = upper
        self.held += 200
        return upper

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Give every text with its owner and copies, and empty the trie."""
        yield from _terminals(self.root, b"")
        self.root, self.held = _Node(b""), 0

    def spill(self, limit: int) -> Iterator[tuple[bytes, int | None, int]]:
        """Hand on whole subtrees, largest first, until half of limit is held."""
        sizes = {first: _weight(child) for first, child in self.root.children.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= limit // 2:
                break
            yield from _terminals(self.root.children.pop(first), b"")
            self.held -= sizes[first]


def _common(label: bytes, key: bytes, at: int) -> int:
    """Length of the prefix that label shares with key from position at on."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == key[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _terminals(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
    stack = [(top, prefix)]
    while stack:
        node, before = stack.pop()
        whole = before + node.label
        if node.copies:
            yield whole, node.owner, node.copies
        stack.extend((child, whole) for child in node.children.values())


def _weight(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        total += len(node.label) + 200
        stack.extend(node.children.values())
    return total


def _rows(found: Iterable[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    names = ["length", "digest", "content", "doc_id", "copies"]
    rows, held = [], 0
    for content, owner, copies in found:
        rows.append((len(content), hashlib.sha256(content).digest(), content, owner, copies))
        held += len(content)
        if held > 4 << 20 or len(rows) >= 10_000:
            yield _batch(rows, names)
            rows, held = [], 0
    if rows:
        yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)


def _merge_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()
    for batch in small_batches(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            trie.add(normalised(text), doc_id)
        if trie.held > TRIE_BYTES:
            yield from _rows(trie.spill(TRIE_BYTES))
    yield from _rows(trie.drain())


def _merge_owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def owners(found: Iterable[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        for batch in _rows(found):
            yield batch.select(["digest", "doc_id", "copies"])

    trie = PatriciaTrie()
    for batch in small_batches(batches):
        columns = (batch[c].to_pylist() for c in ("content", "doc_id", "copies"))
        for content, doc_id, copies in zip(*columns, strict=True):
            trie.add(content, doc_id, copies)
        if trie.held > TRIE_BYTES:
            yield from owners(trie.spill(TRIE_BYTES))
    yield from owners(trie.drain())


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = [hashlib.sha256(normalised(t)).digest() for t in batch["text"].to_pylist()]
        rest = batch.drop_columns(["text"])
        yield pa.record_batch([*rest.columns, pa.array(found, pa.binary())], [*rest.schema.names, "digest"])


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, keep_id (smallest doc_id) and group_size.

    A subtree that left a trie early to bound its memory may return as a second row
    for the same text; the last aggregation joins such rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (
        texts.mapInArrow(_merge_texts, _PARTIAL)
        .repartition("length", "digest")
        .mapInArrow(_merge_owners, "digest binary, doc_id long, copies long")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    )


def _with_owners(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, more columns, digest, keep_id and group_size of every document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)
    return texts.mapInArrow(_digests, widened(texts.drop("text"), "digest binary")).join(text_owners(docs), "digest")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id is kept.  Repeated rows of the
    kept doc_id are all marked kept; a null doc_id is kept only if its whole group has
    none.  An empty table gives no rows; other columns of docs are ignored.
    """
    return _with_owners(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, that with the smallest doc_id, with the columns of docs.

    Different texts stay even if they share a doc_id or have none.
    """
    owners = _with_owners(docs, row_key().alias("key")).filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return only_keys(docs, owners.groupBy("digest").agg(F.min("key").alias("key")))


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and group size of every document of the documents table."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
