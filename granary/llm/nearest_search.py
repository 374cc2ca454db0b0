"""Exact top-k search by inner product over quantised vectors, with M-trees.

One extra coordinate turns the largest inner product into the smallest distance, so a metric tree
can search for it.  Each task builds trees over bounded runs of its rows.  A node keeps a pivot,
the covering radius of what it holds and its distance to its parent's pivot.  A search takes nodes
in the order of the least distance they allow, each with all queries it may still serve; stored
distances and the triangle inequality rule out nodes and rows before any distance to them is
computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.shipping import context_with_package

PAGE = 256
FANOUT = 32
ROWS_PER_TREE = 50_000
QUERIES_PER_PASS = 20_000
QUERY_BLOCK = 1024
FIRST_ROWS = 2000  # whose products bound the answers before the search
SLACK = 1e-6  # relative, for rounding in distances; scores are exact


@dataclass
class Node:
    """A page of rows, or the nodes below."""

    pivot: np.ndarray
    radius: float
    rows: np.ndarray | None = None  # of a page, nearest to the pivot first
    spread: np.ndarray | None = None  # distance of each row to the pivot
    below: list[Node] = field(default_factory=list)
    pivots: np.ndarray | None = None  # of the nodes below
    radii: np.ndarray | None = None
    to_pivot: np.ndarray | None = None  # distances of their pivots to this one


class MetricTree:
    """An M-tree over integer vectors held as doubles."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.reach = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.draw = np.random.default_rng(3)
        self.root = self._build(np.arange(len(ids)), self.points[0])

    def _build(self, rows: np.ndarray, pivot: np.ndarray) -> Node:
        spread = np.linalg.norm(self.points[rows] - pivot, axis=1)
        if len(rows) <= PAGE:
            order = np.argsort(spread, kind="stable")
            return Node(pivot, float(spread.max()), rows[order], spread[order])
        chosen = self.draw.choice(rows, FANOUT, replace=False)
        centres = self.points[chosen]
        gaps = (centres**2).sum(axis=1) - 2 * self.points[rows] @ centres.T
        nearest = gaps.argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # mostly copies of one point: split evenly
            nearest = np.arange(len(rows)) * FANOUT // len(rows)
        below = [self._build(rows[nearest == k], centres[k]) for k in range(FANOUT) if (nearest == k).any()]
        pivots = np.array([n.pivot for n in below])
        return Node(
            pivot, float(spread.max()), below=below, pivots=pivots, radii=np.array([n.radius for n in below]),
            to_pivot=np.linalg.norm(pivots - pivot, axis=1),
        )

    def search(self, best: BestProducts, asked: np.ndarray) -> None:
        """Enter the highest products of the queries numbered ``asked`` into ``best``.

        Queries travel together: a node is taken with all queries that it may still serve, in the
        order of the least distance it allows any of them, so a page is multiplied with a block of
        queries at once.
        """
        points = np.column_stack([best.queries, np.zeros(len(best.queries))])
        lengths = (best.queries**2).sum(axis=1) + self.reach
        slack = SLACK * (1 + np.sqrt(lengths))

        def limits(queries: np.ndarray) -> np.ndarray:
            """The distance within which a row can still enter each query's list."""
            return np.sqrt(np.maximum(0.0, lengths[queries] - 2 * best.least[queries])) + slack[queries]

        gaps = np.linalg.norm(points[asked] - self.root.pivot, axis=1)
        heap = [(0.0, 0, asked, gaps, self.root)]
        pushed = 1
        while heap:
            _, _, queries, gaps, node = heapq.heappop(heap)
            within = limits(queries)
            able = gaps - node.radius <= within
            if not able.any():
                continue
            queries, gaps, within = queries[able], gaps[able], within[able]
            if not node.below:
                first, last = np.searchsorted(node.spread, [(gaps - within).min(), (gaps + within).max()])
                rows = node.rows[first : last + 1]
                best.enter(queries, self.ids[rows], self.vectors[rows] @ best.queries[queries].T)
                continue
            served = np.abs(gaps[:, None] - node.to_pivot) - node.radii <= within[:, None]
            for k in np.flatnonzero(served.any(axis=0)).tolist():
                some = queries[served[:, k]]
                to_child = np.linalg.norm(points[some] - node.pivots[k], axis=1)
                heapq.heappush(heap, (float((to_child - node.radii[k]).min()), pushed, some, to_child, node.below[k]))
                pushed += 1


class BestProducts:
    """For each query the ``most`` ids of highest inner product so far, ties to smaller ids.

    ``least`` is the product that a row must reach to count: that of the last id in a full list,
    or a lower bound known before.  An id held by several rows counts once, with its highest
    product, and a query's own id never.
    """

    def __init__(self, own_ids: np.ndarray, queries: np.ndarray, most: int, least: np.ndarray | None = None):
        self.own_ids, self.queries, self.most = own_ids, queries, most
        self.least = np.full(len(queries), -np.inf) if least is None else least.copy()
        self.ids = [np.zeros(0, np.int64) for _ in queries]
        self.scores = [np.zeros(0) for _ in queries]

    def enter(self, queries: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        """Take in ``products``, a row per id and a column per query."""
        high = products >= self.least[queries]
        for column in np.flatnonzero(high.any(axis=0)).tolist():
            query = int(queries[column])
            rows = np.flatnonzero(high[:, column])
            rows = rows[ids[rows] != self.own_ids[query]]
            found, scores = np.append(self.ids[query], ids[rows]), np.append(self.scores[query], products[rows, column])
            order = np.lexsort((found, -scores))
            order = order[np.sort(np.unique(found[order], return_index=True)[1])][: self.most]
            self.ids[query], self.scores[query] = found[order], scores[order]
            if len(order) == self.most:
                self.least[query] = max(self.least[query], scores[order[-1]])


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, size, vector``: rows whose components are all finite, as ``floor(scale * x)``."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(value) > 0) & finite)
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select(F.col("vec_id").cast("long"), F.size(value).alias("size"), scaled.alias("vector"))


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of rows of one length, at most ``ROWS_PER_TREE`` at a time."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        sizes = batch["size"].to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            parts = held.setdefault(size, [])
            parts.append((part["vec_id"].to_numpy(), part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)))
            if sum(len(i) for i, _ in parts) >= ROWS_PER_TREE:
                yield tuple(map(np.concatenate, zip(*held.pop(size), strict=True)))
    for parts in held.values():
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a bounded table, by the length of the vectors."""
    sizes = table["size"].to_numpy()
    parts = {size: table.filter(pa.array(sizes == size)).combine_chunks() for size in np.unique(sizes).tolist()}
    return {n: (t["vec_id"].to_numpy(), pa.concat_arrays(t["vector"].chunks).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)) for n, t in parts.items()}


def highest_products(vectors: DataFrame, queries: DataFrame, most: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``most`` ids of highest inner product.

    Both tables have ``vec_id, embedding``.  An id held by several rows is one answer, with its
    highest product.  A row is no answer to its own id; vectors of another
    length than the query's, and vectors that are null, empty or hold a null or non-finite
    component, take no part.  Ties go to the smaller id; if there are fewer ids, all are given.
    Scores must stay below 2**53 to be exact.
    """
    spark = vectors.sparkSession
    context = context_with_package(spark)
    rows, asked = usable(vectors, scale), usable(queries, scale).dropDuplicates(["vec_id"])
    # Dealt out evenly, no task depends on how the files were cut or how often an id is repeated.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    start = _by_length(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIRST_ROWS).toArrow())
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    passes = -(-asked.count() // QUERIES_PER_PASS)
    for k in range(passes):  # each pass sends a bounded block of queries to all rows
        block = _by_length(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k).toArrow())
        # Products with a few rows bound the answers from below before any tree is searched.
        bounded = {}
        for size, (own, vectors_asked) in block.items():
            best = BestProducts(own, vectors_asked, most)
            if size in start:
                best.enter(np.arange(len(own)), start[size][0], start[size][1] @ vectors_asked.T)
            bounded[size] = (own, vectors_asked, best.least)
        shared = context.broadcast(bounded)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for ids, values in _by_size(batches):
                if values.shape[1] not in shared.value:
                    continue
                own, vectors_asked, least = shared.value[values.shape[1]]
                best, tree = BestProducts(own, vectors_asked, most, least), MetricTree(ids, values)
                for first in range(0, len(own), QUERY_BLOCK):
                    tree.search(best, np.arange(first, min(first + QUERY_BLOCK, len(own))))
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(own, [len(i) for i in best.ids]),
                        "vec_id": np.concatenate(best.ids),
                        "score": np.concatenate(best.scores).astype(np.int64),
                    }
                )

        found = found.unionByName(rows.mapInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others of highest inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return highest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
