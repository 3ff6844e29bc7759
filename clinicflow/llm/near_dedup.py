"""Near-duplicate groups by consistent weighted sampling.

Texts are sets of word shingles weighted by TF-IDF.  Each text gets a sketch of consistent
weighted samples, cut into bands; texts that share a band are candidates and are gathered in
neighbourhoods.  Inside a neighbourhood the weighted Jaccard similarity of all its texts is
computed exactly, in blocks, and those at or above the threshold form groups.

The shingles of a text with many copies weigh little and an edit of it weighs much.  So that a
near copy is found however common its text is, pairs whose similarity without weights reaches
the threshold count as well, and the sketch has as many bands of unweighted samples.

Texts with the same words in the same order are one candidate, so a text that fills a third of
the corpus is compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import shingles as sh
from clinicflow.llm.common import checkpointed, key_id, one_per_key, only_keys, row_key, small_batches, table
from clinicflow.llm.components import connected

THRESHOLD = 0.8

#: 10 bands of 4 samples, with and without weights: a pair at the threshold of either
#: similarity shares a band with a probability of 99.5 %.
BANDS, BAND_SAMPLES = 10, 4

#: Share of equal samples below which two texts that share a band are not neighbours.
NEIGHBOURS = 0.3

#: Texts and bytes of text in a block of a neighbourhood.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 4 << 20

#: Distinct shingles that a block is multiplied with at once.
COLUMNS = 4096

#: Multipliers that join the samples of a band into one key.
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], "uint64")


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text and the row key, which tells texts apart that share a doc_id or have none."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key().alias("key"))


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The distinctiveness of each shingle slot, from the document frequencies of all texts."""
    width = sh.SLOTS // 16

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sh.SLOTS, "int64")
        for batch in small_batches(batches):
            found = [sh.slots(sh.shingles(words)[0]) for words in sh.text_words(batch["text"].to_pylist())]
            total += np.bincount(np.concatenate(found), minlength=sh.SLOTS)
        yield from parts({part: total[part * width : (part + 1) * width] for part in range(16)})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counters in zip(batch["part"].to_pylist(), batch["counters"].to_pylist(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counters, "int64")
        yield from parts(totals)

    def parts(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            columns = [pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())]
            yield pa.record_batch(columns, ["part", "counters"])

    schema = "part int, counters binary"
    frequencies = np.zeros(sh.SLOTS, "int64")
    for part, counters in docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        frequencies[part * width : (part + 1) * width] = np.frombuffer(counters, "int64")
    return sh.distinctiveness(frequencies, docs.count())


def sketches(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """doc_id, row key, a digest of the text's words, its bands and its samples, 16 bits each."""
    samples = BANDS * BAND_SAMPLES

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, bands, marks = [], [], []
            for words in sh.text_words(batch["text"].to_pylist()):
                hashes, counts = sh.shingles(words)
                weighted = sh.consistent_samples(hashes, sh.weights(hashes, counts, idf), samples)
                found = np.concatenate([weighted, sh.plain_samples(sh.occurrences(hashes, counts), samples)])
                digests.append(_digest(words))
                keys = found.reshape(-1, BAND_SAMPLES)
                bands.append(sh.mix(keys @ _ODD + np.arange(len(keys), dtype="uint64")).astype("int64") if len(words) else [])
                marks.append(found.astype("uint16").tobytes())
            columns = [
                batch["doc_id"],
                batch["key"],
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(marks, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "key", "digest", "bands", "marks"])

    return _texts(docs).mapInArrow(sketch, "doc_id long, key string, digest binary, bands array<long>, marks binary")


def _digest(words: np.ndarray) -> bytes:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def neighbourhoods(texts: DataFrame) -> DataFrame:
    """node and root, both row keys, for distinct texts that may be similar, from their bands.

    Each text is linked to the smallest key of every band that it shares, if their samples
    agree often enough, so links grow with the texts and not with the pairs of a band.
    """
    banded = texts.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("first"), F.count("*").alias("texts")).filter("texts > 1")
    links = banded.join(shared, "band").filter("key != first").select("key", "first").distinct()
    marks = texts.select("key", "marks")
    pairs = links.join(marks, "key").join(marks.select(F.col("key").alias("first"), F.col("marks").alias("first_marks")), "first")

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch[c].to_pylist()), "uint16").reshape(batch.num_rows, -1) for c in ("marks", "first_marks")
            )
            near = pa.array((left == right).mean(1) >= NEIGHBOURS)
            yield pa.record_batch([batch["key"].filter(near), batch["first"].filter(near)], ["a", "b"])

    return connected(pairs.select("key", "first", "marks", "first_marks").mapInArrow(alike, "a string, b string"))


def similarities(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every two texts, the larger of that with weights and that without.

    Two texts without words are equal.
    """
    found = [sh.occurrences(*sh.shingles(words)) for words in sh.text_words(texts)]
    sizes = np.array([len(f) for f in found])
    values, column, held = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(texts)), sizes)
    weight = idf[sh.slots(values)].astype("float32")
    totals = np.bincount(row, weight[column], len(texts))
    # Only shingles of two texts or more can add to what is shared.
    place = np.cumsum(held > 1) - 1
    common = held[column] > 1
    row, column, weight = row[common], place[column[common]], np.sqrt(weight[held > 1])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared, plain = np.zeros((2, len(texts), len(texts)), "float32")
    for start in range(0, len(weight), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(texts), min(COLUMNS, len(weight) - start)), "float32")
        block[row[low:high], column[low:high] - start] = weight[column[low:high]]
        shared += block @ block.T
        np.sign(block, out=block)
        plain += block @ block.T
    return np.maximum(_jaccard(shared, totals), _jaccard(plain, sizes))


def _jaccard(shared: np.ndarray, totals: np.ndarray) -> np.ndarray:
    union = totals[:, None] + totals[None, :] - shared
    return np.divide(shared, union, out=np.ones_like(shared), where=union > 0, casting="unsafe")


def _groups(near: np.ndarray) -> Iterator[np.ndarray]:
    """Connected rows of a symmetric matrix of links."""
    left = np.ones(len(near), "bool")
    for start in range(len(near)):
        if left[start]:
            inside, border = np.zeros(len(near), "bool"), np.zeros(len(near), "bool")
            border[start] = True
            while border.any():
                inside |= border
                border = near[border].any(0) & ~inside
            left &= ~inside
            yield np.flatnonzero(inside)


def verified_links(texts: DataFrame, idf: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Links a, b between texts of a neighbourhood whose similarity reaches the threshold.

    texts has key, text and root.  A neighbourhood too large for one task is cut into
    blocks, and every two blocks meet in a task of their own.  Each task gives the links
    that hold its groups together, not all similar pairs.
    """
    sizes = texts.groupBy("root").agg(F.count("*").alias("texts"), F.sum(F.length("text")).alias("chars"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_BYTES), F.lit(1))
    own = F.pmod(F.xxhash64("key"), "blocks")
    dealt = (
        texts.join(sizes.select("root", blocks.alias("blocks")), "root")
        .select("key", "text", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "text", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in small_batches(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        ends: tuple[list[int], list[int]] = ([], [])
        for _, members in groupby(rows, key=lambda r: r[2:]):
            ids, members_texts = zip(*((r[0], r[1]) for r in members), strict=True)
            if len(ids) > 1:
                for group in _groups(similarities(list(members_texts), idf) >= threshold - 1e-6):
                    first, *others = sorted(ids[i] for i in group)
                    ends[0].extend(others)
                    ends[1].extend([first] * len(others))
        yield pa.record_batch([pa.array(e, pa.string()) for e in ends], ["a", "b"])

    return dealt.mapInArrow(compare, "a string, b string")


def _grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """doc_id and row key of every document, and the smallest key of its group as keep_key."""
    idf = inverse_frequencies(docs)
    sketched = checkpointed(sketches(docs, idf))
    copies = sketched.groupBy("digest").agg(F.min("key").alias("first_key"))
    owned = sketched.select("doc_id", "key", "digest").join(copies, "digest").select("doc_id", "key", "first_key")
    distinct = sketched.join(copies.select(F.col("first_key").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    near = neighbourhoods(distinct)
    members = near.union(near.select("root", "root").distinct()).withColumnRenamed("node", "key")
    texts = one_per_key(docs.select("doc_id", F.col("text").cast("string").alias("text"))).join(members, "key")
    groups = connected(verified_links(texts.select("key", F.coalesce("row.text", F.lit("")).alias("text"), "root"), idf, threshold))
    return owned.join(groups, F.col("first_key") == F.col("node"), "left").select(
        "doc_id", "key", F.coalesce("root", "first_key").alias("keep_key")
    )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, keep_id and kept.

    keep_id is the smallest doc_id of the document's group, which is the document to keep.
    Groups are what links of at least the threshold connect.  Texts without words, null ones
    included, are equal to each other.  An empty table gives no rows; columns other than
    doc_id and text are ignored.  Documents that share a doc_id or have none are told apart
    by their texts; one without an id is kept only if its whole group has none.
    """
    return _grouped(docs, threshold).select(
        "doc_id", key_id("keep_key").alias("keep_id"), (F.col("key") == F.col("keep_key")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of docs."""
    return only_keys(docs, _grouped(docs, threshold).filter("key = keep_key"))


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the documents table."""
    return near_duplicates(table(spark, tables_dir, "documents"))
