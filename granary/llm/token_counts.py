"""Count the tokens of every document without merging most of them.

Many words are tokens of the vocabulary themselves.  Before the job starts, every vocabulary
string is run through the merges once; those that come out as one token are proven to count
one wherever they stand alone.  Tasks count such words directly and merge only the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.encoding import Encoder, load_tokenizer, per_process, read_tokenizer
from granary.llm.shipping import context_with_package
from granary.llm.words import slices


def whole_tokens(definition: str) -> frozenset[str]:
    """Texts of vocabulary entries that the tokenizer encodes as that one token when alone."""
    tokenizer = load_tokenizer(definition)
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = tokenizer.decode_batch([[i] for i in ids])
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for i, t, e in zip(ids, texts, encoded, strict=True) if e.ids == [i])


class Counter(Encoder):
    """Counts tokens; only words outside ``whole`` are merged."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__(definition, lambda ids: len(ids) // 4)
        self.one = bytes(4)
        self.words_alone = whole

    def _word(self, word: str) -> bytes:
        return self.one if word in self.words_alone else super()._word(word)

    def count(self, texts: list[str]) -> list[int]:
        return [sum(v) for v in self.values(texts)]


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    Null texts count as empty (0 bytes, 0 tokens).  Repeated rows and null ids are kept,
    other columns are ignored, and an empty table gives an empty result.
    """
    whole = context_with_package(docs.sparkSession).broadcast(whole_tokens(definition))  # at most the vocabulary
    source = context_with_package(docs.sparkSession).broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_process(Counter, source.value, whole.value)
        for batch in batches:
            counts = [n for _, part in slices(batch["text"]) for n in counter.count(part.to_pylist())]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": np.array(counts, np.int64)}
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = dict(docs.dtypes)["doc_id"]
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    definition = read_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), definition)
