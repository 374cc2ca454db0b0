"""Score texts for toxicity by their nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples; words that tell the labels apart weigh
more.  The examples lie in an inverted index cut into blocks; each block keeps the largest weight
of each word, which bounds the cosine of everything in it.  Blocks whose bound lies below the
neighbours found in the likeliest blocks are never opened, so the neighbours are exact.  Words that
many examples hold would open every block; their share of the cosines comes from one matrix product
for many texts.  The neighbours vote by their cosine, and votes on labelled texts outside the index
turn votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.sampling import at_most, is_held_out
from granary.llm.shipping import context_with_package
from granary.llm.words import hashed_words
from granary.session import cut_lineage

EXAMPLES = 20_000  # labelled texts to learn the words' weights and the calibration from
INDEXED = 4_000  # of these, texts that may become neighbours
NEIGHBOURS = 30
BLOCK = 64
COMMON = 1 / 32  # share of the examples from which on a word counts as common
TOGETHER = 128  # texts in one matrix product
LIKELIEST = 4  # blocks opened before the others are judged by their bounds


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i]`` to ``ends[i]``, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, term by term and block by block.

    A cell holds the postings of one term in one block; common terms have a row of a matrix instead.
    """

    terms: np.ndarray  # sorted word hashes
    term_weights: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    term_cells: np.ndarray  # first cell of each term, with the number of cells at the end
    blocks: np.ndarray  # of each cell
    highest: np.ndarray  # largest weight in each cell
    cell_postings: np.ndarray  # first posting of each cell, with their number at the end
    examples: np.ndarray  # of each posting
    weights: np.ndarray  # of each posting
    rows: np.ndarray  # of each term in the matrix, -1 if it is not common
    common_postings: tuple[np.ndarray, np.ndarray, np.ndarray]  # row, example and weight of the matrix's entries
    base: float  # share of label 1
    slope: float = 1.0  # of the calibration, on the log-odds of votes
    shift: float = 0.0

    @classmethod
    def build(cls, terms: np.ndarray, term_weights: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray):
        """``vectors``: term numbers and counts of each example."""
        base = float((labels.sum() + 0.1) / (len(labels) + 2))
        filled = [i for i, (t, _) in enumerate(vectors) if len(t)]
        # Examples with the same heaviest word share blocks, which keeps the other blocks' bounds low.
        kept = sorted(filled, key=lambda i: (labels[i], vectors[i][0][np.argmax(term_weights[vectors[i][0]])], ids[i]))
        # Narrow types and one column at a time: millions of postings pass through here.
        term = np.concatenate([np.zeros(0, np.int32), *(vectors[i][0].astype(np.int32) for i in kept)])
        weight = np.empty(len(term), np.float32)
        ends = np.cumsum([0, *(len(vectors[i][0]) for i in kept)])
        for i, a, b in zip(kept, ends[:-1], ends[1:], strict=True):
            own = (1 + np.log(vectors[i][1])) * term_weights[vectors[i][0]]
            weight[a:b] = own / np.linalg.norm(own)
        example = np.repeat(np.arange(len(kept), dtype=np.int32), np.diff(ends))
        rows_of = np.full(len(terms), -1)
        often = np.flatnonzero(np.bincount(term, minlength=len(terms)) > COMMON * len(kept))
        rows_of[often] = np.arange(len(often))
        dense = (rows_of >= 0)[term]
        common = rows_of[term[dense]].astype(np.int32), example[dense], weight[dense]
        order = np.flatnonzero(~dense)
        order = order[np.argsort(term[order], kind="stable")]  # examples ascend within each term
        term, weight, example = term[order], weight[order], example[order]
        first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(example // BLOCK, prepend=-1) != 0))
        return cls(
            terms, term_weights, labels[kept], ids[kept],
            np.searchsorted(term[first], np.arange(len(terms) + 1)),
            example[first] // BLOCK,
            np.maximum.reduceat(weight, first) if len(first) else weight,
            np.append(first, len(term)), example, weight, rows_of, common, base,
        )

    @cached_property
    def common(self) -> np.ndarray:
        """Weights of common terms, terms x examples; filled where it is used, so that it is never sent."""
        rows, examples, weights = self.common_postings
        matrix = np.zeros((self.rows.max(initial=-1) + 1, len(self.labels)))
        matrix[rows, examples] = weights
        return matrix

    def nearest(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the ``most`` nearest examples that share a word with it, and their cosines.

        Ties go to the first in the index.
        """
        for texts in batched(vectors, TOGETHER):
            queries = [(1 + np.log(counts)) * self.term_weights[terms] for terms, counts in texts]
            queries = [q / np.linalg.norm(q) if len(q) else q for q in queries]
            often = np.zeros((len(texts), len(self.common)))
            for line, (terms, _), query in zip(often, texts, queries, strict=True):
                rows = self.rows[terms]
                line[rows[rows >= 0]] = query[rows >= 0]
            for scores, (terms, _), query in zip(often @ self.common, texts, queries, strict=True):
                rare = self.rows[terms] < 0
                yield self._best(scores, terms[rare], query[rare], most)

    def _best(self, scores: np.ndarray, terms: np.ndarray, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the given terms to the ``scores`` of all examples that can still be among the nearest."""
        if not len(scores):
            return np.zeros(0, np.int64), scores
        starts, ends = self.term_cells[terms], self.term_cells[terms + 1]
        cells, shares = ranges(starts, ends), np.repeat(query, ends - starts)
        blocks = self.blocks[cells]
        bounds = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK))
        bounds += np.bincount(blocks, shares * self.highest[cells], len(bounds))

        def open_blocks(chosen: np.ndarray) -> None:
            here = np.flatnonzero(chosen[blocks])
            a, b = self.cell_postings[cells[here]], self.cell_postings[cells[here] + 1]
            at = ranges(a, b)
            np.add(scores, np.bincount(self.examples[at], np.repeat(shares[here], b - a) * self.weights[at], len(scores)), out=scores)

        likely = np.zeros(len(bounds), bool)
        likely[np.argsort(-bounds, kind="stable")[:LIKELIEST]] = True
        open_blocks(likely)
        # Scores of unopened blocks lack their rare words, so this can only be too low.
        least = np.partition(scores, -most)[-most] if len(scores) > most else 0.0
        open_blocks(~likely & (bounds >= least - 1e-12))
        hits = np.flatnonzero(scores)
        if len(hits) > most:  # ties with the last one stay until they are put in order
            hits = hits[scores[hits] >= np.partition(scores[hits], -most)[-most]]
        found = hits[np.argsort(-scores[hits], kind="stable")[:most]]
        return found, scores[found]

    def votes(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], most: int) -> Iterator[tuple[float, np.ndarray]]:
        """Share of label 1 among each text's neighbours, voting by their squared cosines, and their places."""
        doubt = 0.01
        for found, cosines in self.nearest(vectors, most):
            weights = cosines**2
            yield float((weights @ self.labels[found] + doubt * self.base) / (weights.sum() + doubt)), found

    def scores(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], most: int) -> Iterator[tuple[float, list[int]]]:
        """Calibrated probability of label 1 for each text, and the ids of the examples that voted."""
        for vote, found in self.votes(vectors, most):
            score = 1 / (1 + np.exp(-self.slope * log_odds(vote) - self.shift)) if len(found) else self.base
            yield float(score), self.ids[found].tolist()


def log_odds(votes):
    inside = np.clip(votes, 0.001, 0.999)
    return np.log(inside / (1 - inside))


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from the votes' log-odds to the labels.

    A weak pull towards the votes themselves keeps it defined for few or one-sided labels.
    """
    x = np.stack([log_odds(votes), np.ones(len(votes))], 1)
    start = np.array([1.0, 0.0])
    curve = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (labels - p) - (curve - start))
        curve += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return (float(curve[0]), float(curve[1])) if curve[0] > 0 else (1.0, 0.0)


def vectors_of(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the numbers of the given terms in it and how often each occurs."""
    for words in hashed_words(texts):
        place = np.searchsorted(terms, words.hashes)
        real = terms[np.minimum(place, len(terms) - 1)] == words.hashes if len(terms) else np.zeros(len(place), bool)
        cuts = np.append(0, np.cumsum(real))[words.offsets]
        place = place[real]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(place[a:b], return_counts=True)


def weighted_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words of the rows of ``examples(text, label, indexed)`` that are indexed, and their weights.

    A weight is the inverse document frequency, raised for words that occur with one label more
    often than chance explains: among n words without any bearing on the labels, the largest
    chi-square is about 2 ln n.  All rows count towards it.
    """
    context_with_package(examples.sparkSession)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "indexed")])
            for words in hashed_words(batch["text"]):
                found = [np.unique(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
                own = np.repeat(kinds[:, words.first_row : words.first_row + len(found)], [len(f) for f in found], axis=1)
                hashes = np.concatenate(found).view(np.int64)
                yield pa.record_batch({"word": hashes, "label": own[0], "indexed": own[1]})

    n, ones = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    words = examples.select("text", "label", "indexed").mapInArrow(distinct, "word long, label long, indexed long")
    counts = words.groupBy("word").agg(F.count("*").alias("df"), F.sum("label").alias("hits"), F.max("indexed").alias("indexed"))
    table = counts.where("indexed = 1").select("word", F.col("df").cast("int"), F.col("hits").cast("int")).toArrow()  # words of INDEXED texts
    terms = table["word"].to_numpy().view(np.uint64)
    df, hits = table["df"].to_numpy().astype(float), table["hits"].to_numpy().astype(float)
    spread = df * (n - df) * ones * (n - ones)
    chi_square = n * (hits * n - df * ones) ** 2 / np.where(spread > 0, spread, np.inf)
    telling = np.sqrt(np.maximum(chi_square - 2 * np.log(max(len(terms), 1)), 0))
    order = np.argsort(terms)
    return terms[order], (np.log(1 + n / df) * (1 + telling))[order]


def fit(labelled: DataFrame, examples: int = EXAMPLES, indexed: int = INDEXED, neighbours: int = NEIGHBOURS) -> ExampleIndex:
    """Learn from about ``examples`` rows of ``labelled(doc_id, text, label)``, or all if there are fewer.

    A fifth of them calibrates the votes; of the others, about ``indexed`` can become neighbours and
    all give the words their weights.  The samples keep the labels' shares, on which the scores rest.
    """
    whole = labelled.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("long"), F.lit(1).alias("_all"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)) == 0
    sample = cut_lineage(at_most(whole, "doc_id", "_all", examples).withColumn("calibrates", part).repartition("doc_id"))
    known = sample.where("not calibrates")
    share = indexed / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("index")), F.lit(1 << 30)) / float(1 << 30)
    known = known.withColumn("indexed", draw < share)
    terms, weights = weighted_terms(known)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(vectors_of(batch["text"], terms))
            columns = [pa.array([v[i] for v in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.record_batch([batch["doc_id"], batch["label"], *columns], ["doc_id", "label", "terms", "counts"])

    rows = known.where("indexed").select("doc_id", "label", "text")
    table = rows.mapInArrow(vectors, "doc_id long, label long, terms array<int>, counts array<int>").toArrow()
    pairs = [(t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(table["terms"], table["counts"], strict=True)]
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    index = ExampleIndex.build(terms, weights, [pairs[i] for i in order], table["label"].to_numpy()[order], table["doc_id"].to_numpy()[order])
    del table, pairs
    model = sample.sparkSession.sparkContext.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v if len(f) else None for v, f in model.value.votes(vectors_of(batch["text"], model.value.terms), neighbours)]
            yield pa.record_batch([pa.array(found, pa.float64()), batch["label"]], ["vote", "label"])

    tried = sample.where("calibrates").select("text", "label").mapInArrow(votes, "vote double, label long").where("vote is not null").toArrow()
    model.destroy()
    slope, shift = calibration(tried["vote"].to_numpy(), tried["label"].to_numpy())
    return replace(index, slope=slope, shift=shift)


def score(docs: DataFrame, index: ExampleIndex, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id, score, predicted, evidence`` for every row of ``docs(doc_id, text)``.

    ``evidence`` lists the ids of the examples that voted, nearest first.  Texts that are null, empty
    or share no word with an example get the share of toxic examples, and no evidence.  Repeated rows
    stay and score alike; an empty table gives an empty result.
    """
    model = context_with_package(docs.sparkSession).broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.value.scores(vectors_of(batch["text"], model.value.terms), neighbours))
            yield pa.record_batch(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, evidence array<long>")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, index: ExampleIndex, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    model = context_with_package(docs.sparkSession).broadcast(index)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.scores(vectors_of(batch["text"], model.value.terms), neighbours)
            yield batch.filter(pa.array([s < 0.5 for s, _ in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fit_on_folder(spark: SparkSession, folder: str) -> ExampleIndex:
    """Learn from the labels outside the held-out fifth; the sample is drawn before any text is read."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col("toxic").isNotNull() & ~is_held_out("doc_id"))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = at_most(labels.withColumn("_all", F.lit(1)), "doc_id", "_all", EXAMPLES).drop("_all")
    return fit(docs.join(F.broadcast(chosen), "doc_id"))  # about EXAMPLES ids


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, fit_on_folder(spark, folder)).withColumn("held_out", is_held_out("doc_id"))
