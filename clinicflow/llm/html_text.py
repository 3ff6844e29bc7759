"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A classifier says what it costs to call a block content
or boilerplate; these costs are the capacities from the source and to the sink.  Blocks
that follow each other or share a parent element are joined by edges, whose capacity is the
cost of labelling them differently.  The minimum cut is the cheapest labelling, so a short
line amid an article stays and a long advert between menus goes.  What a page says by its
elements and attribute names is one more cost: a plain mark such as <nav> weighs most, a name
that only mentions boilerplate weighs less than the classifier and the neighbours.

The classifier is a logistic regression on the text of blocks alone.  It is trained on blocks
whose page marks them as content or boilerplate by its elements and attribute names.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.common import small_batches, table, widened
from clinicflow.llm.html_blocks import Block, blocks

#: Pages that the classifier is trained on, chosen by a hash of their id.
SAMPLE_PAGES = 500

#: Blocks of a sample page that training looks at.
SAMPLE_BLOCKS = 200

#: Least hint of the blocks that the classifier learns from.
CLEAR_HINT = 0.5

#: Costs: of going against the page's own marks, and of labelling neighbours differently.
MARKED, FOLLOWING, SIBLINGS = 6.0, 0.5, 0.5

#: Most that the classifier may add to a block's cost.
CLASSIFIER_LIMIT = 4.0


def features(block: Block) -> list[float]:
    words = block.text.count(" ") + 1
    size = len(block.text)
    stops = sum(map(block.text.count, ".,;:!?"))
    return [
        1.0,
        math.log1p(words),
        min(1.0, block.linked / size),
        min(1.0, stops / words),
        float(block.text[-1] in ".!?:…\"'”»"),
        float(block.heading),
        float(block.listed),
        float("©" in block.text or "|" in block.text),
    ]


def fit_classifier(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[float]:
    """Weights of features() from at most sample_pages pages with page_id and html.

    All weights are zero where no page marks both content and boilerplate.
    """
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [b for page in batch["html"].to_pylist() for b in blocks(page or "")[:SAMPLE_BLOCKS] if abs(b.hint) >= CLEAR_HINT]
            columns = [pa.array([features(b) for b in found], pa.list_(pa.float64())), pa.array([b.hint > 0 for b in found], pa.bool_())]
            yield pa.record_batch(columns, ["features", "content"])

    rows = (
        pages.select("page_id", "html")
        .join(F.broadcast(chosen), "page_id", "left_semi")
        .select("html")
        .mapInArrow(marked, "features array<double>, content boolean")
        .toPandas()
    )
    size = len(features(Block("x", 0, 0, 0, False, False)))
    if rows["content"].nunique() < 2:
        return [0.0] * size
    x, y = np.array(rows["features"].tolist()), rows["content"].to_numpy(float)
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    weights = np.zeros(size)
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (y - p)) - weights
        bend = (x * (balance * p * (1 - p))[:, None]).T @ x + np.eye(size)
        weights += np.linalg.solve(bend, slope)
    return weights.tolist()


class Network:
    """Flow network for labelling; nodes 0 to size - 1 lie between source and sink."""

    def __init__(self, leaning: list[float]) -> None:
        """leaning: positive for content, negative for boilerplate, by its cost."""
        self.spare = list(leaning)
        self.edges: list[dict[int, float]] = [{} for _ in leaning]

    def join(self, a: int, b: int, cost: float) -> None:
        self.edges[a][b] = self.edges[a].get(b, 0.0) + cost
        self.edges[b][a] = self.edges[b].get(a, 0.0) + cost

    def _push(self, came: dict[int, int], end: int) -> None:
        route = [end]
        while came[route[-1]] >= 0:
            route.append(came[route[-1]])
        route.reverse()
        steps = list(zip(route, route[1:]))
        amount = min(self.spare[route[0]], -self.spare[end], *(self.edges[a][b] for a, b in steps))
        self.spare[route[0]] -= amount
        self.spare[end] += amount
        for a, b in steps:
            self.edges[a][b] -= amount
            self.edges[b][a] += amount

    def content(self) -> set[int]:
        """Nodes on the source's side of the minimum cut.

        Each search starts from one node with capacity left from the source and stops at the
        nearest with capacity left to the sink.  What a failed search has seen can't reach
        the sink any more, so later searches pass it by.
        """
        cut: set[int] = set()
        for start in range(len(self.spare)):
            while self.spare[start] > 1e-9 and start not in cut:
                came, queue, end = {start: -1}, deque([start]), None
                while queue and end is None:
                    node = queue.popleft()
                    for other, room in self.edges[node].items():
                        if room > 1e-9 and other not in came and other not in cut:
                            came[other] = node
                            if self.spare[other] < -1e-9:
                                end = other
                                break
                            queue.append(other)
                if end is None:
                    cut.update(came)
                else:
                    self._push(came, end)
        return cut


def main_text(page: str | None, weights: list[float]) -> str:
    """Content blocks joined by line breaks; empty for a null page or one without text."""
    found = blocks(page or "")
    leaning = []
    for block in found:
        learnt = sum(w * f for w, f in zip(weights, features(block), strict=True))
        leaning.append(max(-CLASSIFIER_LIMIT, min(CLASSIFIER_LIMIT, learnt)) + MARKED * block.hint)
    network = Network(leaning)
    latest: dict[int, int] = {}
    for at, block in enumerate(found):
        if at:
            network.join(at - 1, at, FOLLOWING)
        if block.parent in latest:
            network.join(latest[block.parent], at, SIBLINGS)
        latest[block.parent] = at
    kept = network.content()
    return "\n".join(b.text for at, b in enumerate(found) if at in kept)


def extract_text(pages: DataFrame, weights: list[float]) -> DataFrame:
    """Replace the column html by text, the page's main text; other columns stay."""
    kept = pages.drop("text")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array([main_text(page, weights) for page in batch["html"].to_pylist()], pa.string())
            others = [name for name in batch.schema.names if name != "html"]
            yield pa.record_batch([*(batch[name] for name in others), texts], [*others, "text"])

    return kept.mapInArrow(extract, widened(kept.drop("html"), "text string"))


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_classifier(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
