"""Find documents that hold benchmark passages, word for word or paraphrased.

Passages are TF-IDF vectors over the words of the benchmark, weighted by how rare each word is in
the whole corpus.  A randomised singular value decomposition gives a space of few dimensions;
overlapping windows of every document, about as long as the passages, are compared with them there.
Pairs with a high cosine, and texts that hold the rarest five words in a row of an item, are checked
by the longest common subsequence of their words, and looser matches also by the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.shipping import context_with_package
from granary.llm.words import Words, hashed_runs, hashed_words, words_of

RANK = 128
STEPS = (8, 16, 32)  # a window is two steps; a passage takes the least step that it fits in, or the last
LEAST_KEPT = 0.7  # of a passage's norm in the latent space
LEAST_COSINE = 0.5
SURE_SHARE, LOOSE_SHARE = 0.8, 0.6
SHORTEST_ITEM = 5
ITEMS_PER_PASS = 5_000
SLICE = 256 << 10
PARTS = 4

Passage = tuple[int, np.ndarray, np.ndarray]  # its item, its terms and their weights


@dataclass
class Item:
    """A benchmark item: its words in order, and the words that answer it."""

    item_id: object
    words: list[int]
    answer: frozenset[int]

    def __post_init__(self):
        self.distinct = frozenset(self.words)


@dataclass
class Part:
    """Passages of about one length in a latent space."""

    step: int
    place: np.ndarray  # the row of each term in the projection
    projection: np.ndarray  # terms of these passages + 1 x rank, zeros for other words
    passages: np.ndarray  # unit vectors
    owner: np.ndarray  # the item of each passage


@dataclass
class Space:
    """What texts are compared with."""

    terms: np.ndarray  # sorted word hashes
    weights: np.ndarray
    parts: list[Part]
    items: list[Item]

    def __post_init__(self):
        """Choose the rarest run of each item; every copy of the item holds it."""
        runs = []
        for item in self.items:
            words = np.array(item.words, np.uint64)
            weights = np.convolve(self.weights[term_places(self.terms, words)], np.ones(SHORTEST_ITEM), "valid")
            runs.append(hashed_runs(words, SHORTEST_ITEM)[weights.argmax()])
        self.run_owner = np.argsort(np.array(runs, np.uint64), kind="stable")
        self.runs = np.array(runs, np.uint64)[self.run_owner]


def term_places(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The number of each word in the sorted ``terms``, or their count for other words."""
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[place] == hashes, place, len(terms))


def word_weights(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The cube of the log of one over each term's share of all words in ``docs``.

    Cubed, since a window repeats the words of every text many times over.  No weight is zero.
    """
    shared = context_with_package(docs.sparkSession).broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for words in hashed_words(batch["text"]):
                total += np.bincount(term_places(shared.value, words.hashes), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"term": seen, "n": total[seen]})

    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(terms) + 1)
    counts[table["term"].to_numpy()] += table["n"].to_numpy()
    return np.log(1 + counts.sum() / counts[:-1]) ** 3


def randomised_svd(spark: SparkSession, rows: list[tuple[list[int], list[float]]], width: int, rank: int) -> np.ndarray:
    """The leading right singular vectors (``width`` x at most ``rank``) of a sparse matrix.

    Tasks multiply their rows; only sums come back, ``rank`` numbers for each column that a task's
    rows use.  They travel as short rows, since one large value is copied many times on its way.
    """
    context = context_with_package(spark)
    data = spark.createDataFrame(rows, "terms array<int>, weights array<double>").repartition(PARTS)

    def gram(basis: np.ndarray) -> np.ndarray:
        shared = context.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, used = np.zeros_like(shared.value), np.zeros(width, bool)
            for batch in batches:
                for terms, weights in zip(batch["terms"].to_pylist(), batch["weights"].to_pylist(), strict=True):
                    weights = np.array(weights)
                    total[terms] += np.outer(weights, weights @ shared.value[terms])
                    used[terms] = True
            columns = np.flatnonzero(used)
            yield pa.record_batch({"term": columns, "sums": pa.array([total[c].tobytes() for c in columns], pa.binary())})

        found = data.mapInArrow(multiply, "term long, sums binary").toArrow()
        shared.destroy()
        product = np.zeros_like(basis)
        np.add.at(product, found["term"].to_numpy(), np.frombuffer(b"".join(found["sums"].to_pylist())).reshape(-1, basis.shape[1]))
        return product

    basis = np.random.default_rng(11).standard_normal((width, min(rank, width)))
    for _ in range(3):
        basis = np.linalg.qr(gram(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ gram(basis))
    return basis @ turn[:, values > 1e-9 * values.max()][:, ::-1]


def latent_space(docs: DataFrame, items: list[Item]) -> Space:
    """Place the items' passages in latent spaces weighted by the corpus."""
    terms = np.unique(np.array([w for i in items for w in i.words], np.uint64))
    weights = word_weights(docs, terms)
    passages: dict[int, list[Passage]] = {}
    for k, item in enumerate(items):
        places = term_places(terms, np.array(item.words, np.uint64))
        cuts = max(1, round(len(places) / (1.5 * STEPS[-1])))
        for part in np.array_split(places, cuts):
            found, counts = np.unique(part, return_counts=True)
            row = counts * weights[found]
            step = next((s for s in STEPS if len(part) <= s), STEPS[-1])
            passages.setdefault(step, []).append((k, found, row / np.linalg.norm(row)))
    parts = [part for step, some in passages.items() for part in _parts(docs.sparkSession, step, some, weights)]
    return Space(terms, weights, parts, items)


def _parts(spark: SparkSession, step: int, passages: list[Passage], weights: np.ndarray) -> Iterator[Part]:
    """Latent spaces in which every passage keeps at least ``LEAST_KEPT`` of its norm.

    Passages that the leading directions of all do not hold get spaces of their own, with as many
    directions as passages.
    """
    used = np.unique(np.concatenate([found for _, found, _ in passages]))
    rows = [(np.searchsorted(used, found), row) for _, found, row in passages]
    if len(passages) > RANK:
        vectors = randomised_svd(spark, [(t.tolist(), w.tolist()) for t, w in rows], len(used), RANK)
    else:
        dense = np.zeros((len(rows), len(used)))
        for line, (found, row) in zip(dense, rows, strict=True):
            line[found] = row
        _, values, turned = np.linalg.svd(dense, full_matrices=False)
        vectors = turned[values > 1e-9 * values.max()].T
    placed = np.array([row @ vectors[found] for found, row in rows])
    norms = np.linalg.norm(placed, axis=1)
    held = norms >= LEAST_KEPT
    if held.any():
        place = np.full(len(weights) + 1, len(used), np.int32)
        place[used] = np.arange(len(used))
        projection = np.vstack([vectors * weights[used, None], np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        owner = np.array([k for k, _, _ in passages])[held]
        yield Part(step, place, projection, (placed[held] / norms[held, None]).astype(np.float32), owner)
    rest = [passages[k] for k in np.flatnonzero(~held)]
    for k in range(0, len(rest), RANK):
        yield from _parts(spark, step, rest[k : k + RANK], weights)


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, by one big-integer step per word of ``text``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    rest = full
    for word in text:
        hit = rest & places.get(word, 0)
        if hit:
            rest = ((rest + hit) | (rest - hit)) & full
    return len(item) - rest.bit_count()


def near_passages(part: Part, words: Words, known: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item, start, end)`` of every window that is close to a passage."""
    blocks = -(-np.diff(words.offsets) // part.step)
    row = np.repeat(np.arange(len(words)), blocks)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = words.offsets[row] + part.step * inside
    places = part.place[known]
    at = np.flatnonzero(places < len(part.projection) - 1)
    if not len(at):
        return
    vectors = np.zeros((len(starts) + 1, part.projection.shape[1]), np.float32)
    owner = np.searchsorted(starts, at, "right") - 1
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    vectors[owner[first]] = np.add.reduceat(part.projection[places[at]], first, axis=0)
    follows = np.append(row[1:] == row[:-1], False)
    windows = vectors[:-1] + vectors[1:] * follows[:, None]
    windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-6)
    for window, passage in np.argwhere(windows @ part.passages.T >= LEAST_COSINE).tolist():
        yield int(row[window]), int(part.owner[passage]), int(starts[window]), int(starts[window]) + 2 * part.step


def shared_runs(space: Space, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item, start, end)`` of every place that holds an item's rarest run."""
    runs = hashed_runs(words.hashes, SHORTEST_ITEM)
    at = np.flatnonzero(space.runs[np.minimum(np.searchsorted(space.runs, runs), len(space.runs) - 1)] == runs)
    rows = np.searchsorted(words.offsets, at, "right") - 1
    for start, row, run in zip(at.tolist(), rows.tolist(), runs[at], strict=True):
        for k in range(*np.searchsorted(space.runs, [run, run + np.uint64(1)])):
            yield row, int(space.run_owner[k]), start, start + SHORTEST_ITEM


def matches(space: Space, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
    """``(row, item, share of the item's words)`` for each item found in each text."""
    for words in hashed_words(texts, SLICE):
        if not len(words.hashes):
            continue
        known = term_places(space.terms, words.hashes)
        best: dict[tuple[int, int], float] = {}
        for text, item, start, end in chain(shared_runs(space, words), *(near_passages(p, words, known) for p in space.parts)):
            words_in_item, key = space.items[item].words, (text, item)
            if best.get(key, 0.0) >= SURE_SHARE:
                continue
            margin = len(words_in_item)
            a = max(int(words.offsets[text]), start - margin)
            b = min(int(words.offsets[text + 1]), end + margin)
            region = words.hashes[a:b].tolist()
            missing = space.items[item].distinct.difference(region)
            if len(missing) > (1 - LOOSE_SHARE) * len(words_in_item):
                continue  # each missing word is one less in common
            share = common_words(words_in_item, region) / len(words_in_item)
            if share >= SURE_SHARE or share >= LOOSE_SHARE and space.items[item].answer <= set(region):
                best[key] = max(share, best.get(key, 0.0))
        for (text, item), share in best.items():
            yield words.first_row + text, item, share


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share``: every document that holds an item of ``benchmark``.

    ``benchmark`` has ``item_id, text`` and may have ``answer``.  Without an answer, the item's
    rarest fifth of words stands for it.  ``share`` is the part of the item's words found in order,
    at least 0.8, or 0.6 if the answer is there too.  Items under five words and null texts match
    nothing; repeated rows are reported each; empty tables give an empty result.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark):
        found = found.unionByName(_search(docs, items, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which ``contaminated`` finds no item, with all their columns.

    Each row is judged by its own text, so rows without an id are cleaned too.
    """
    kept = docs
    for items in _passes(benchmark):
        shared = _shared_space(docs, items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[r for r, _, _ in matches(shared.value, batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept


def _passes(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The items long enough to search for, in parts of bounded size: each is broadcast."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    benchmark = benchmark.select("item_id", "text", answer.cast("string").alias("answer")).where("text is not null").distinct()
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        items = [Item(r.item_id, words_of(r.text).tolist(), frozenset(words_of(r.answer or "").tolist())) for r in part]
        items = [i for i in items if len(i.words) >= SHORTEST_ITEM]
        if items:
            yield items


def _shared_space(docs: DataFrame, items: list[Item]) -> Broadcast:
    space = latent_space(docs, items)
    for item in items:
        if not item.answer:
            rare = sorted(set(item.words), key=lambda w: (-space.weights[np.searchsorted(space.terms, np.uint64(w))], w))
            item.answer = frozenset(rare[: -(-len(rare) // 5)])
    return context_with_package(docs.sparkSession).broadcast(space)


def _search(docs: DataFrame, items: list[Item], schema: str) -> DataFrame:
    shared = _shared_space(docs, items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(matches(shared.value, batch["text"]))
            taken = batch["doc_id"].take(pa.array([r for r, _, _ in rows], pa.int64()))
            ids = pa.array([shared.value.items[i].item_id for _, i, _ in rows])
            kind = ids.type if len(ids) else pa.int64()
            yield pa.record_batch([taken, ids.cast(kind), pa.array([s for _, _, s in rows], pa.float64())], ["doc_id", "item_id", "share"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
