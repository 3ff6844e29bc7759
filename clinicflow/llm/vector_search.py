"""Exact top-k search by inner product with a Voronoi partition of the vectors.

Vectors are grouped by their nearest pivot, and each group is summed up by its size and
radius.  A query's k-th best score among a small set of known vectors is a floor for its
result; a group can only matter if the query's score with the pivot, plus the radius times
the query's length, reaches that floor.  Queries are sent to such groups alone and solved
there.  Groups are split into blocks of bounded size, so a vector that fills a third
of the table is many tasks' work.  The queries are split into parts of neighbouring groups, and
a block is copied to those parts alone that hold a query which may need it.  Each copy meets
its part in a task of its own, so neither side of a task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.common import table

TOP = 20
QUERY_STEP = 20
SCALE = 64

#: Known vectors that give each query its floor, and how many of them are pivots.
SAMPLE_VECTORS = 4096
PIVOTS = 64

#: Vectors in a block, and queries that a task scores at once.
BLOCK_VECTORS = 8192
QUERY_BLOCK = 256

#: Queries that meet a block in one task, about; the copies of a block grow with the parts that need it.
PART_QUERIES = 32_768


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and the vector as whole numbers, floor(scale * x), as an array of doubles.

    Null vectors and vectors with null or non-finite components are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & ~odd).select("vec_id", whole.alias("vector"))


def _matrix(vectors: pa.Array | pd.Series | list, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    rows = vectors.to_pylist() if isinstance(vectors, pa.Array) else list(vectors)
    out = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        out[at, : len(row)] = row
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def query_parts(sizes: dict[int, int], groups: int) -> tuple[np.ndarray, np.ndarray]:
    """First part and number of parts for the queries of each group, from the groups' sizes.

    Small groups share a part until it is full; a large one is split into parts of its own.
    """
    first, parts = np.zeros(groups, "int64"), np.ones(groups, "int64")
    part, filled = 0, 0
    for group, size in sorted(sizes.items()):
        if filled and filled + size > PART_QUERIES:
            part, filled = part + 1, 0
        first[group], parts[group] = part, max(1, -(-size // PART_QUERIES))
        part, filled = part + parts[group] - 1, filled + size if parts[group] == 1 else PART_QUERIES
    return first, parts


def nearest_by_inner_product(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The top highest scores of every query among all vectors but its own.

    Both tables have vec_id and vector, an array of whole numbers.  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id.  A query gets fewer rows if
    there are fewer vectors, and repeated rows of a vector count once each.  Repeated rows of
    a query are one query; other vectors under its vec_id are queries with ranks of their own.
    """
    spark = vectors.sparkSession
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    width = int(vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample_ids, sample = chosen["vec_id"].to_numpy("int64"), _matrix(chosen["vector"], width)
    pivots = np.unique(sample[:PIVOTS], axis=0)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_matrix(batch["vector"], width), pivots)
            group = apart.argmin(1)
            columns = [pa.array(group.astype("int32")), pa.array(apart[np.arange(len(group)), group])]
            yield pa.record_batch([*batch.columns, *columns], ["vec_id", "vector", "group", "apart"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, group int, apart double")
    found = placed.groupBy("group").agg(F.max("apart"), F.count("*")).collect()
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), "int64")
    for group, apart, size in found:
        radius[group], blocks[group] = apart, -(-size // BLOCK_VECTORS)

    single = queries.select("vec_id", "vector").distinct().withColumn("mark", F.xxhash64("vec_id", "vector"))
    seated = single.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, group int, apart double")
    first_part, group_parts = query_parts(dict(seated.groupBy("group").count().collect()), len(pivots))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(), _matrix(batch["vector"], width)
            marks = batch["mark"].to_numpy()
            for start in range(0, len(ids), QUERY_BLOCK):
                part, own = rows[start : start + QUERY_BLOCK], ids[start : start + QUERY_BLOCK]
                mark = marks[start : start + QUERY_BLOCK]
                known = np.where(own[:, None] == sample_ids[None, :], -np.inf, part @ sample.T)
                floor = np.partition(known, -top, axis=1)[:, -top] if len(sample_ids) >= top else np.full(len(part), -np.inf)
                reach = part @ pivots.T + np.sqrt((part**2).sum(1))[:, None] * radius[None, :]
                home = _distances(part, pivots).argmin(1)
                place_of = first_part[home] + mark % group_parts[home]
                query, group = np.nonzero((reach >= floor[:, None] - 1e-3) & (blocks > 0)[None, :])
                copies = blocks[group]
                query, group = np.repeat(query, copies), np.repeat(group, copies)
                block = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)
                for at in range(0, len(query), 10_000):
                    q = query[at : at + 10_000]
                    yield pa.record_batch(
                        [pa.array(own[q]), pa.array(list(part[q]), pa.list_(pa.float64())), pa.array(floor[q]),
                         pa.array(group[at : at + 10_000].astype("int32")), pa.array(block[at : at + 10_000]),
                         pa.array(mark[q]), pa.array(place_of[q])],
                        ["query_id", "query", "floor", "group", "block", "mark", "part"],
                    )

    def solve(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("vec_id")
        ids, rows = held["vec_id"].to_numpy("int64"), _matrix(held["vector"], width)
        out: list[tuple[np.ndarray, ...]] = []
        for start in range(0, len(asked) if len(held) else 0, QUERY_BLOCK):
            part = asked.iloc[start : start + QUERY_BLOCK]
            scores = _matrix(part["query"], width) @ rows.T
            own, floors, marks = part["query_id"].to_numpy("int64"), part["floor"].to_numpy(), part["mark"].to_numpy()
            scores[own[:, None] == ids[None, :]] = -np.inf
            for at, query in enumerate(own):
                near = np.flatnonzero((scores[at] >= floors[at]) & (scores[at] > -np.inf))
                best = near[np.argsort(-scores[at, near], kind="stable")[:top]]
                out.append((np.full(len(best), query), np.full(len(best), marks[at]), ids[best], scores[at, best].astype("int64")))
        columns = map(np.concatenate, zip(*out, strict=True)) if out else [np.zeros(0, "int64")] * 4
        return pd.DataFrame(dict(zip(["query_id", "mark", "vec_id", "score"], columns, strict=True)))

    sizes = spark.createDataFrame([(i, int(n)) for i, n in enumerate(blocks)] or [(0, 0)], "group int, blocks long")
    asked = single.mapInArrow(
        send, "query_id long, query array<double>, floor double, group int, block long, mark long, part long"
    )
    # One row per group, with a number for each part at most.
    needed = asked.groupBy("group").agg(F.collect_set("part").alias("parts")).join(sizes, "group")
    held = placed.join(F.broadcast(needed), "group").select(
        "group", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector", F.explode("parts").alias("part")
    )
    task = ["group", "block", "part"]
    partial = asked.groupBy(*task).cogroup(held.groupBy(*task)).applyInPandas(
        solve, "query_id long, mark long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every vector whose id is divisible by QUERY_STEP, among all vectors."""
    vectors = scaled(table(spark, tables_dir, "embeddings"))
    return nearest_by_inner_product(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
