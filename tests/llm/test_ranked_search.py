"""Ranked search against scores of all documents, and the effect of skipping."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from clinicflow.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def _expected(docs, items, best):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    total = sum(c.total() for _, c in counts)
    n_docs = sum(c.total() > 0 for _, c in counts)
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, c in counts:
            length = 100 - 25 + 25 * c.total() * n_docs // max(1, total)
            score = 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for _, d in counts) + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * length)) if c[term] else 0
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if no_id else doc_id, -score) for rank, (score, no_id, doc_id) in enumerate(sorted(found)[:best], 1)]
    return rows


def test_best_documents_equal_those_of_all_scores(spark, documents, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["Été", "ÉTÉ", "two-part", "a_b", "Ünder score", "İ"]
    draw = lambda n: " ".join(words[min(len(words) - 1, int(rng.expovariate(0.06)))] for _ in range(n))
    docs = [(i, draw(rng.randint(0, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(150)] + [(5000, None), (5001, "..."), (5002, "w1 " * 20_000), (None, docs[7][1]), docs[3]]
    items = [(i, draw(12)) for i in range(12)] + [(20, docs[7][1]), (21, "nowhere"), (22, None), (23, ""), (24, "w1 W1 w1 w70")]
    rng.shuffle(docs)
    monkeypatch.setattr(rs, "PASS_CHARS", 700)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = rs.ranked_search(documents(docs).repartition(5), asked).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(docs, items, rs.BEST))


def test_no_documents_or_queries_give_no_rows(spark, documents):
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rs.ranked_search(documents([]), asked).count() == 0
    assert rs.ranked_search(documents([(1, "word")]), asked.limit(0)).count() == 0


def test_blocks_that_cannot_count_are_not_scored(monkeypatch):
    """Of two groups of documents that share a common term, only the one like the query is opened."""
    docs, columns, impacts = [], [], []
    for doc in range(2000):
        for column in (0, 1 if doc % 2 else 2):
            docs.append(doc)
            columns.append(column)
            impacts.append(1000 if column else 10)
    shard = rs.Shard(np.arange(2000), np.array(docs), np.array(columns), np.array(impacts))
    query = rs.Query(1, np.array([0, 1]), np.array([5, 100]))
    scored = defaultdict(int)
    add = rs.Query.add
    monkeypatch.setattr(rs.Query, "add", lambda self, scores, *rest: (scored.update(n=scored["n"] + len(scores)), add(self, scores, *rest)))
    shard.search(query, 20)
    assert query.doc_ids.tolist() == list(range(1, 41, 2))
    assert scored["n"] == 1000
