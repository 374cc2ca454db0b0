"""Find documents whose word n-gram sets are alike, and the classes they form.

Texts with equal sets are one text with several copies.  Every distinct text gets a MinHash
signature; texts that share a band of it may be alike.  Such pairs are compared a few MinHash
values at a time and dropped once it is all but impossible that their Jaccard similarity reaches
the threshold (the posterior under a uniform prior).  The rest are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.components import components
from granary.llm.shipping import context_with_package
from granary.llm.words import Words, hashed_words, mix
from granary.session import cut_lineage

ROWS, BANDS = 5, 26  # a pair at similarity 0.8 shares no band once in 30,000 times
HASHES = ROWS * BANDS
STEPS = (20, 40, 80, HASHES)
FILTER_BITS = 1 << 26
TOLERANCE = 1e-6
BLOCK = 1024
_draws = np.random.default_rng(7).integers(1, 1 << 32, (2, HASHES), dtype=np.uint64).astype(np.uint32)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each step, the fewest equal MinHash values with which a pair stays in the race."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = {}
    for n in STEPS:
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                needed[n] = matches
                break
    return needed


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct word n-grams of each text; shorter texts are one n-gram as a whole."""
    hashes, size = words.hashes, len(words.hashes)
    grams = np.zeros(max(0, size - n + 1), np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(grams)]
    grams = mix(grams)
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        elif b > a:
            places = np.arange(b - a, 2 * (b - a), dtype=np.uint64)
            yield mix(mix(hashes[a:b] ^ mix(places)).sum(keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    low = np.concatenate(sets).astype(np.uint32) if sets else np.zeros(0, np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES if sets else 0):
        out[:, k] = np.minimum.reduceat((low ^ _draws[0, k]) * (_draws[1, k] | np.uint32(1)), starts)
    return out


def describe_texts(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, low, high, signature``: a fingerprint of each text's n-gram set and its MinHash."""
    context_with_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                sets = list(shingle_sets(words, n))
                rows = signatures([s for s in sets if len(s)])
                filled = iter(rows)
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(words.first_row, len(sets)),
                        np.array([s.sum() for s in sets], np.uint64).view(np.int64),
                        np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64),
                        pa.array([next(filled).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "low", "high", "signature"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(describe, "doc_id long, low long, high long, signature binary")


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
        ids = np.repeat(batch["id"].to_numpy(zero_copy_only=False), BANDS)
        yield pa.record_batch({"id": ids, "key": keys.ravel().view(np.int64)})


def member_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit set for every ``id``, lowest bit of each byte first.

    It lets tasks skip most texts of no group before anything is shuffled; the few that pass by
    chance drop out in the join that follows.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = ids.groupBy((bit / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(xxhash64(id), {FILTER_BITS}) % 64))")).alias("bits"))
    table = words.toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint8)


def _linked_pairs(rows: pd.DataFrame, first: int, second: int, threshold: float, needed: dict[int, int]) -> np.ndarray:
    """Positions of all pairs of texts, one of each block, whose sets reach the threshold."""
    sign = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, HASHES)
    sets = [np.frombuffer(s, np.uint64) for s in rows["grams"]]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.cumsum([0, *sizes])
    own = [codes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    block = rows["block"].to_numpy()
    right = np.flatnonzero(block == second)
    marked = np.zeros(codes.max() + 1, bool)
    pairs = []
    for i in np.flatnonzero(block == first).tolist():
        rest = right[right > i] if first == second else right
        rest = rest[np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i])]
        equal, done = np.zeros(len(rest), np.int64), 0
        for step in STEPS:
            equal = equal + (sign[rest, done:step] == sign[i, done:step]).sum(axis=1)
            alive = equal >= needed[step]
            rest, equal, done = rest[alive], equal[alive], step
        if len(rest):
            marked[own[i]] = True
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            common = np.add.reduceat(marked[np.concatenate([own[j] for j in rest])].astype(np.int64), starts)
            marked[own[i]] = False
            alike = rest[common >= threshold * (sizes[rest] + sizes[i] - common)]
            pairs.append(np.column_stack([np.full(len(alike), i), alike]))
    return np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)


def _lowest_linked(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each text, the smallest id in its connected component."""
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, pairs[:, 0], low[pairs[:, 1]])
        np.minimum.at(low, pairs[:, 1], low[pairs[:, 0]])
    return low


def alike_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest id among the documents reached through links, its own if there
    are none; ``n_links`` counts the other documents at or above the threshold, copies included.
    Null texts and texts without a word are like no other.  A repeated row counts as a copy, and
    an id with several texts as one document that holds them all.  Rows without an id get the
    class of their text if a document has it, else null.
    """
    spark = docs.sparkSession
    texts = cut_lineage(describe_texts(docs, n))
    equal = texts.where("signature is not null").groupBy("low", "high")
    equal = cut_lineage(equal.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    chosen = equal.select("id", "copies").where("id is not null").groupBy("id").agg(F.max("copies").alias("copies"))
    signed = texts.join(chosen, texts.doc_id == chosen.id, "left_semi").where("signature is not null")

    # Texts that share a band: each is linked to the first of its bucket, so buckets of any size stay small.
    keys = signed.select(F.col("doc_id").alias("id"), "signature").mapInArrow(_band_keys, "id long, key long")
    keys = cut_lineage(keys)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    groups = components(keys.join(shared.select("key", "first"), "key").select(F.col("id").alias("a"), F.col("first").alias("b")))

    # Large groups are cut into blocks, and every two blocks meet in a task of their own.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = cut_lineage(groups.join(sizes, "root").join(chosen, "id"))
    bundles = max(1, members.count() // BLOCK)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    needed = least_matches(threshold)
    maybe = context_with_package(spark).broadcast(member_filter(members))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bit"].to_numpy()
            batch = batch.filter(pa.array(maybe.value[bits >> 3] >> (bits & 7) & 1 == 1))
            for words in hashed_words(batch["text"]):
                sets = list(shingle_sets(words, n))
                filled = [i for i, s in enumerate(sets) if len(s)]
                ids = batch["id"].slice(words.first_row, len(sets)).take(pa.array(filled, pa.int64()))
                signs = [s.tobytes() for s in signatures([sets[i] for i in filled])]
                grams = [sets[i].tobytes() for i in filled]
                yield pa.record_batch([ids, pa.array(signs, pa.binary()), pa.array(grams, pa.binary())], ["id", "signature", "grams"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, first, second), own in rows.groupby(["root", "first", "second"]):
            own = own.sort_values("id", ignore_index=True)
            pairs = _linked_pairs(own, first, second, threshold, needed)
            if len(pairs):
                ids, copies = own["id"].to_numpy(), own["copies"].to_numpy()
                links = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(own)) + np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(own))
                found.append(pd.DataFrame({"id": ids, "low": _lowest_linked(pairs, ids), "links": links.astype(np.int64)})[links > 0])
        return pd.concat(found) if found else pd.DataFrame({"id": [], "low": [], "links": []}, dtype="int64")

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    rows = rows.withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))
    full = rows.mapInArrow(with_sets, "id long, signature binary, grams binary").join(members, "id")
    dealt = full.select("*", block.alias("block"), other.alias("other"))
    dealt = dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bundles))).otherwise(F.xxhash64("root", "first", "second"))
    linked = dealt.withColumn("task", task).drop("blocks", "other", "bit").groupBy("task").applyInPandas(compare, "id long, low long, links long")
    linked = cut_lineage(linked)

    roots = components(linked.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = equal.join(roots, "id", "left").join(links, "id", "left")
    classes = classes.select("low", "high", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return texts.drop("signature").join(classes, ["low", "high"], "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word runs."""
    return alike_documents(spark.read.parquet(f"{folder}/documents.parquet"))
