"""Draw the documents of a corpus that look most like a target set of texts.

Texts are described by their words and pairs of neighbouring words, hashed into buckets by
CRC-32.  A bucket that is fuller in the target than in the corpus speaks for a document; the
mean over its features, plus repeatable Gumbel noise, ranks the documents, and the best share
is drawn.

Words are found with an Aho-Corasick automaton.  Its dictionary holds each word between two
delimiters, and its payload is the word's checksum and length; the checksum of a pair follows
from the payloads of its two words alone.  The dictionary has a fixed greatest size and learns
the words that a worker meets often; words outside it are hashed from the text, so the result
never depends on what it holds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.encoding import per_process
from granary.llm.shipping import context_with_package
from granary.llm.words import slices
from granary.operators.ranking import running_sums
from granary.session import cut_lineage

BUCKETS = 10_000
DICTIONARY_WORDS = 60_000
DICTIONARY_WORD_BYTES = 40
_SPACE = 32

# Digits, a-z and all bytes of non-ASCII characters make words; A-Z are lower-cased, the rest delimits.
_PLAIN = np.full(256, _SPACE, np.uint8)
for _first, _last, _shift in ((48, 57, 0), (65, 90, 32), (97, 122, 0), (128, 255, 0)):
    _PLAIN[_first : _last + 1] = np.arange(_first + _shift, _last + _shift + 1)


def _crc_tables() -> np.ndarray:
    """For each power 2^k: four tables that advance a CRC-32 over 2^k zero bytes, one per byte of it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    values = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32)[:, None] * 8)
    tables = [step[values & 255] ^ (values >> 8)]
    for _ in range(31):
        tables.append(_advance(tables[-1], tables[-1]))
    return np.stack(tables)


def _advance(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    found = tables[0][crcs & 255]
    for k in range(1, 4):
        found = found ^ tables[k][(crcs >> np.uint32(8 * k)) & 255]
    return found


_TABLES = _crc_tables()
_SPACE_CRC = np.uint32(zlib.crc32(b" "))


def joined_crcs(first: np.ndarray, second: np.ndarray, second_lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after the other, from the CRC-32 of each and the second's length."""
    out, left, k = first.copy(), second_lengths.copy(), 0
    while left.any():
        rows = np.flatnonzero(left & 1)
        out[rows] = _advance(_TABLES[k], out[rows])
        left >>= 1
        k += 1
    return out ^ second


class WordDictionary:
    """Finds the words of a text and gives their checksums and lengths."""

    def __init__(self, most_words: int = DICTIONARY_WORDS):
        self.most_words = most_words
        self.words: list[str] = []
        self.crcs = self.lengths = np.zeros(0, np.uint32)
        self.automaton = None
        self.missed: Counter[bytes] = Counter()

    def _learn(self) -> None:
        """Add the words that were missed more than once, the most frequent first."""
        room = self.most_words - len(self.words)
        self.words += [w.decode("latin-1") for w, n in self.missed.most_common(room) if n > 1]
        self.missed.clear()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(self.words):
            self.automaton.add_word(f" {word} ", number)
        self.automaton.make_automaton()
        self.crcs = np.array([zlib.crc32(w.encode("latin-1")) for w in self.words], np.uint32)
        self.lengths = np.array([len(w) for w in self.words], np.uint32)

    def scan(self, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, crcs, lengths)`` of the words in bytes that begin and end with a space."""
        edges = np.flatnonzero(np.diff((plain != _SPACE).view(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        crcs, lengths = np.zeros(len(starts), np.uint32), (ends - starts).astype(np.uint32)
        unknown = np.ones(len(starts), bool)
        data = plain.tobytes()
        if self.words:
            hits = np.fromiter(self.automaton.iter(data.decode("latin-1")), [("end", "i8"), ("number", "i8")])
            rows = np.searchsorted(ends, hits["end"])
            crcs[rows] = self.crcs[hits["number"]]
            unknown[rows] = False
        rows = np.flatnonzero(unknown)
        words = [data[a:b] for a, b in zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)]
        crcs[rows] = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        if len(self.words) < self.most_words:
            self.missed.update(w for w in words if len(w) <= DICTIONARY_WORD_BYTES)
            if len(self.missed) > max(2000, len(self.words)):
                self._learn()
        return starts, crcs, lengths


def _plain_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as plain bytes, a space before the first and after each, and where each text starts."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(filled).to_numpy(zero_copy_only=False)
    starts = 1 + np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int64)
    return _PLAIN[np.frombuffer((" " + " ".join(filled.to_pylist()) + " ").encode(), np.uint8)], starts


def text_buckets(dictionary: WordDictionary, texts: pa.Array, buckets: int = BUCKETS) -> pa.Array:
    """Per text, the buckets of its words and word pairs in text order, as little-endian unsigned 16-bit integers."""
    plain, bounds = _plain_texts(texts)
    starts, crcs, lengths = dictionary.scan(plain)
    owners = np.searchsorted(starts, bounds)  # words before each text
    pairs = np.zeros(len(crcs), np.uint32)
    if len(crcs) > 1:
        led = joined_crcs(np.full(len(crcs) - 1, _SPACE_CRC), crcs[1:], lengths[1:])
        pairs[:-1] = joined_crcs(crcs[:-1], led, lengths[1:] + np.uint32(1))
    both = np.stack([crcs, pairs], axis=1).ravel() % np.uint32(buckets)
    counts = np.diff(owners)
    last = owners[1:][counts > 0] - 1  # the last word of a text starts no pair
    both = np.delete(both, 2 * last + 1)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(2 * counts - 1, 0))]) * 2
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(both.astype("<u2").tobytes())]
    )


def _with_buckets(texts: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, features`` of ``texts(doc_id, text)``, stored: the scan runs once and feeds counts and scores."""
    context_with_package(texts.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = per_process(WordDictionary, DICTIONARY_WORDS)
        for batch in batches:
            for first, part in slices(batch["text"]):
                found = text_buckets(dictionary, part, buckets).cast(pa.binary())
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(part)), "features": found})

    return cut_lineage(texts.mapInArrow(scan, "doc_id long, features binary"))


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; each task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch["features"]:
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=buckets)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})

    counted = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in counted.collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, both smoothed by one."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def rank_by_importance(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs(doc_id, text)``.

    ``target(text)`` shows what is wanted.  ``rank`` counts from 1 over the ``percent`` of the
    documents with at least ``least_words`` words that score highest, ties to the smaller id; it
    is null for all that are not drawn.  Null and empty texts have no features and weight 0.
    Rows that repeat an id are rows of their own; rows without an id share one noise value and
    win ties.  Other columns are ignored, and empty tables give an empty result.  There can be at
    most 65,536 buckets.
    """
    if buckets > 1 << 16:
        raise ValueError("at most 65,536 buckets")
    spark = docs.sparkSession
    features = _with_buckets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), buckets)
    wanted = _with_buckets(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets))
    shipped = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(v.as_buffer(), "<u2") for v in batch["features"]]
            weights = [int(shipped.value[f].sum()) // len(f) if len(f) else 0 for f in found]
            sizes = pa.array([len(f) for f in found], pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_features": sizes, "weight": pa.array(weights, pa.int64())})

    weighed = features.mapInArrow(weigh, "doc_id long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    long_enough = F.col("n_features") >= 2 * least_words - 1
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("n_features"), F.col("weight")]
    ranked = running_sums(weighed.withColumn("score", F.col("weight") + noise), order, {"rank": long_enough.cast("long")})
    drawn = features.where(F.length("features") >= 2 * (2 * least_words - 1)).count() * percent // 100
    return ranked.withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_by_importance` draws; an id must not stand in several rows."""
    drawn = rank_by_importance(docs, target, percent, **settings).where("rank is not null")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents by how much they look like the benchmark and draw a quarter of them."""
    return rank_by_importance(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
