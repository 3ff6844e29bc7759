"""Exact ranked search of documents for text queries, over blocked posting lists.

Documents are cut into small shards, each with an inverted index of its own.  A term's posting
list is ordered by similarity: documents on the same side of random planes stand together.
Consecutive ones form a block, whose summary holds the largest impact of every term in it.
The summary bounds the score of each document of the block, so a block is skipped only when that
bound stays below the lowest score that still counts.  Lists are opened in the order of what
their term can add, and no further ones once the remaining terms together cannot reach it.

A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))); its impact in a document grows with its
frequency there and shrinks with the document's length.  All scores are integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinicflow.llm.common import checkpointed, small_batches, table

BEST = 20

#: Characters of query text that are searched for in one pass over the documents, about.
PASS_CHARS = 1_000_000

BLOCK_DOCS = 64

#: Documents times terms of a shard.
SHARD_CELLS = 12_000_000

_PLANES = 16
_NO_ID = np.iinfo("int64").max

# Letters, digits and all bytes of non-ASCII characters stand for terms; A-Z become lower case.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n_terms, and how often each term of the vocabulary occurs: terms and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term: i for i, term in enumerate(shared.value)}
        other = len(numbers)
        for batch in small_batches(batches):
            words = [terms(text) for text in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, words), "int64", len(words))
            found = np.fromiter(map(numbers.get, chain.from_iterable(words), repeat(other)), "int64", sizes.sum())
            keys = np.repeat(np.arange(len(words)) * other, sizes)[found < other] + found[found < other]
            keys, counts = np.unique(keys, return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(words) + 1) * other).astype("int32")
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype("int32"))) for x in (keys % max(1, other), counts)]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), *lists], ["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


@dataclass
class Query:
    """What is searched for: the terms' numbers and weights, and the best documents so far."""

    item_id: object
    terms: np.ndarray
    weights: np.ndarray
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, "int64"))
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, "int64"))

    def least(self, best: int) -> int:
        """The lowest score that still counts."""
        return int(self.scores[-1]) if len(self.scores) == best else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, best: int) -> None:
        counting = scores >= self.least(best)
        scores = np.concatenate([self.scores, scores[counting]])
        doc_ids = np.concatenate([self.doc_ids, doc_ids[counting]])
        first = np.lexsort([doc_ids, -scores])[:best]
        self.scores, self.doc_ids = scores[first], doc_ids[first]


class Shard:
    """Some documents with an inverted index of similarity-ordered blocks."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        """docs, columns and impacts tell which document has which term, and its impact."""
        self.terms, places = np.unique(columns, return_inverse=True)
        self.impacts = np.zeros((len(doc_ids), len(self.terms)), "int32")
        self.impacts[docs, places] = impacts
        planes = np.random.default_rng(0).standard_normal((len(self.terms), _PLANES)).astype("float32")
        centred = self.impacts - self.impacts.mean(axis=0, dtype="float32")
        sides = (centred @ planes > 0) @ (1 << np.arange(_PLANES))
        order = np.argsort(sides, kind="stable")
        self.impacts, self.doc_ids = self.impacts[order], doc_ids[order]
        self.highest = self.impacts.max(axis=0, initial=0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        """A term's posting list and the summaries of its blocks."""
        if column not in self.lists:
            rows = np.flatnonzero(self.impacts[:, column])
            blocks = [rows[i : i + BLOCK_DOCS] for i in range(0, len(rows), BLOCK_DOCS)]
            self.lists[column] = rows, np.stack([self.impacts[block].max(axis=0) for block in blocks])
        return self.lists[column]

    def search(self, query: Query, best: int) -> None:
        """Add the shard's best documents to the query's."""
        columns = np.searchsorted(self.terms, query.terms)
        present = columns < len(self.terms)
        present[present] = self.terms[columns[present]] == query.terms[present]
        columns, weights = columns[present], query.weights[present]
        reach = weights * self.highest[columns]
        order = np.argsort(-reach, kind="stable")
        remaining = np.cumsum(reach[order][::-1])[::-1]
        seen = np.zeros(len(self.doc_ids), bool)
        for i, at_most in zip(order, remaining, strict=True):
            if at_most < query.least(best):
                break
            rows, summaries = self.blocks(int(columns[i]))
            open_blocks = summaries[:, columns] @ weights >= query.least(best)
            rows = rows[np.repeat(open_blocks, BLOCK_DOCS)[: len(rows)]]
            rows = rows[~seen[rows]]
            seen[rows] = True
            query.add(self.impacts[np.ix_(rows, columns)] @ weights, self.doc_ids[rows], best)


def _shards(batch: pa.RecordBatch, n_docs: int, n_terms: int) -> Iterator[Shard]:
    sizes = batch["terms"].value_lengths().to_numpy()
    columns, counts = (batch[name].flatten().to_numpy().astype("int64") for name in ("terms", "counts"))
    if batch.num_rows > 1 and batch.num_rows * len(np.unique(columns)) > SHARD_CELLS:
        half = batch.num_rows // 2
        yield from _shards(batch.slice(0, half), n_docs, n_terms)
        yield from _shards(batch.slice(half), n_docs, n_terms)
        return
    length = 100 - 25 + 25 * batch["n_terms"].to_numpy() * n_docs // n_terms
    impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes))
    doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
    yield Shard(doc_ids, np.repeat(np.arange(batch.num_rows), sizes), columns, impacts)


def _search_pass(docs: DataFrame, items: list[tuple[object, str]], best: int) -> DataFrame:
    """query, doc_id and score: the best documents that each task found for each item."""
    wanted = [Counter(terms(text)) for _, text in items]
    vocabulary = sorted(set(chain.from_iterable(wanted)))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    vectors = checkpointed(term_counts(docs, vocabulary))
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
    queries = []
    for (item_id, _), counts in zip(items, wanted, strict=True):
        columns = sorted(numbers[term] for term in counts)
        times = [counts[vocabulary[c]] * weight[c] for c in columns]
        queries.append(Query(item_id, np.array(columns, "int64"), np.array(times, "int64")))
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Query(q.item_id, q.terms, q.weights) for q in shared.value]
        for batch in batches:
            for shard in _shards(batch, n_docs, max(1, n_terms)):
                for query in found:
                    shard.search(query, best)
        numbers = np.repeat(np.arange(len(found)), [len(q.scores) for q in found])
        doc_ids, scores = (np.concatenate([getattr(q, name) for q in found] or [[]]).astype("int64") for name in ("doc_ids", "scores"))
        yield pa.record_batch([pa.array(numbers), pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The best documents for each query: item_id, rank, doc_id and score, scores above 0 only.

    docs has doc_id and text, queries item_id and text.  Equal scores go by ascending doc_id, null
    last.  Null and empty texts hold no term.  Repeated documents count as often as they occur;
    repeated queries are answered once, and different texts of one item_id each have ranks of
    their own.  Queries are searched for in passes of about PASS_CHARS, all documents in each.
    """
    asked = queries.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    passes = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    answers = []
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        items = [tuple(row) for row in part.orderBy("item_id", "text").collect()]
        names = docs.sparkSession.createDataFrame(
            [(i, item_id) for i, (item_id, _) in enumerate(items)], f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        ranked = _search_pass(docs, items, best).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
        answers.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    result = answers[0]
    for answer in answers[1:]:
        result = result.unionByName(answer)
    return result


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
