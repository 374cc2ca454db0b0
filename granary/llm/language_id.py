"""Predict the language of whole texts by naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters and spaces.  Every run of one to three characters is
hashed to a bucket; a language's score is the sum of its log-probabilities over all runs.
The matrix of log-probabilities has a fixed number of buckets and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.sampling import at_most, is_held_out
from granary.llm.shipping import context_with_package
from granary.llm.words import slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
EXAMPLES_PER_LANGUAGE = 5000
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    """Which code points are letters."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, offsets, letters)``: all n-grams, the first of each text, letters per text.

    Runs without a letter go to bucket ``BUCKETS``, which no language scores.
    """
    tail = "\n" * (max(ORDERS) - 1)
    lowered = [t.lower() + tail for t in texts]
    sizes = np.array([len(t) for t in lowered])
    ends = np.cumsum(sizes)
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter()[points]
    points = np.where(letter, points, 32).astype(np.uint32)
    own = np.ones(len(points), bool)
    for k in range(1, len(tail) + 1):
        own[ends - k] = False
    parts = []
    run, any_letter = np.zeros_like(points), np.zeros_like(letter)
    for n in range(max(ORDERS)):
        run = run * np.uint32(0x01000193) + np.roll(points, -n) + np.uint32(1)
        any_letter = any_letter | np.roll(letter, -n)
        if n + 1 in ORDERS:
            mixed = (run ^ (run >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            parts.append(np.where(own & any_letter, mixed >> np.uint32(16), BUCKETS).astype(np.int32))
    starts = ends - sizes
    return np.stack(parts), starts, np.add.reduceat(letter.astype(np.int64), starts)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """``(languages, log-probabilities)`` from ``labelled(text, lang)``."""
    context_with_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, part in slices(batch["text"]):
                texts, own = part.to_pylist(), langs[first : first + len(part)]
                for lang in set(own.tolist()):
                    grams, _, _ = hashed_ngrams([t for t, x in zip(texts, own, strict=True) if x == lang])
                    found = np.bincount(grams.ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                    counts[lang] = counts.get(lang, 0) + found
        for lang, found in counts.items():
            buckets = np.flatnonzero(found)
            yield pa.record_batch({"lang": [lang] * len(buckets), "bucket": buckets, "n": found[buckets]})

    cells = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = cells.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()  # languages x BUCKETS cells at most
    found = np.array(table["lang"].to_pylist(), object)
    langs = sorted(set(found.tolist()))
    counts = np.full((BUCKETS + 1, len(langs)), 0.5)
    for i, lang in enumerate(langs):
        own = found == lang
        counts[table["bucket"].to_numpy()[own], i] += table["n"].to_numpy()[own]
    matrix = np.log(counts[:BUCKETS] / counts[:BUCKETS].sum(axis=0, keepdims=True)) if langs else counts[:BUCKETS]
    return langs, np.vstack([matrix, np.zeros((1, len(langs)))]).astype(np.float32)


def predict(docs: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    ``score`` is the posterior probability of the predicted language.  Null texts and texts
    without letters give ``und`` with score 0, as does a model that learned no language.
    Repeated rows stay; ties go to the language first in the alphabet.
    """
    model = context_with_package(docs.sparkSession).broadcast((langs, matrix))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        labels = np.array([*names, UNKNOWN], object)
        for batch in batches:
            best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, part in slices(batch["text"]):
                grams, starts, letters = hashed_ngrams(part.to_pylist())
                total = np.zeros((len(part), len(names)))
                for i in range(len(names)):
                    column = np.ascontiguousarray(weights[:, i])
                    for order in grams:
                        total[:, i] += np.add.reduceat(column[order], starts, dtype=np.float64)
                known = (letters > 0) & (len(names) > 0)
                if names:
                    top = total.max(axis=1, keepdims=True)
                    best.append(np.where(known, total.argmax(axis=1), len(names)))
                    sure.append(np.where(known, 1 / np.exp(total - top).sum(axis=1), 0.0))
                else:
                    best.append(np.zeros(len(part), np.int64))
                    sure.append(np.zeros(len(part)))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(labels[np.concatenate(best)], pa.string()), np.concatenate(sure)],
                ["doc_id", "lang_pred", "score"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str, per_language: int = EXAMPLES_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every document, having learned from at most ``per_language`` texts
    of each language outside the held-out fifth.

    Ids are drawn before any text is read, so only texts to learn from are moved.  An empty table
    gives an empty result.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out("doc_id"))
    chosen = at_most(labelled.select("doc_id", "lang"), "doc_id", "lang", per_language).distinct()  # ids of about per_language rows a language
    langs, matrix = learn(labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi"))
    return predict(docs, langs, matrix).withColumn("held_out", is_held_out("doc_id"))
