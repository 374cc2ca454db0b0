"""Write a corpus as token ids in compact binary files, and read it back.

Format (``.s8b``, little-endian).  Ids are packed into 64-bit words: the top four bits select
how many ids a word holds and how wide they are, so small ids share a word.  An id too wide for
any selector is escaped: its word points into a table of raw 64-bit values.  Ids are packed in
blocks of 1,024; each block starts on a word of its own whose offset is stored, so all blocks are
encoded and decoded side by side with numpy.

    magic "S8BTOKEN"; five int64: documents, ids, blocks, words, escapes
    int64 document ids, int64 ends (ids up to and including each document), int64 block offsets,
    uint64 escapes, uint64 words
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.encoding import Encoder, per_process, read_tokenizer
from granary.llm.shipping import context_with_package
from granary.llm.words import slices
from granary.session import cut_lineage, run_folder

MAGIC = b"S8BTOKEN"
BLOCK = 1024
FILE_IDS = 2_000_000
NO_ID = np.iinfo(np.int64).min  # stands for a missing document id in a file
ESCAPE = 15
# Ids per word for selectors 0 to 14; each id then has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTHS = 60 // COUNTS


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, block offsets, escapes)`` of unsigned 64-bit ids."""
    ids = ids.astype(np.uint64)
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    # For each place, the selector that packs the most ids from there to the end of its block:
    # the widest id of the next 1, 2, 3, ... ids grows from the widest of fewer.
    bits = np.full((blocks, BLOCK), 255, np.uint8)
    bits.ravel()[:n] = np.frexp(ids.astype(np.float64))[1]
    best, widest, seen = np.full((blocks, BLOCK), ESCAPE, np.int8), bits, 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        more = int(COUNTS[selector]) - seen
        if more:
            later = np.full_like(widest, 255)
            later[:, : BLOCK - more] = widest[:, more:]
            widest, seen = np.maximum(widest, later), seen + more
        best[widest <= WIDTHS[selector]] = selector
    best = best.ravel()[:n]
    # Walk all blocks at once, one word of each per step.
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    steps, owners = [], []
    live = np.arange(blocks)
    while len(live):
        steps.append(at[live])
        owners.append(live)
        at[live] += np.where(best[at[live]] == ESCAPE, 1, COUNTS[np.minimum(best[at[live]], 14)])
        live = live[at[live] < ends[live]]
    starts = np.sort(np.concatenate(steps)) if steps else np.zeros(0, np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate(owners), minlength=blocks))]) if steps else np.zeros(1, np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in range(len(COUNTS) - 1):
        rows = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector] if len(rows) else 0):
            words[rows] |= ids[starts[rows] + k] << np.uint64(k * WIDTHS[selector])
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, offsets, ids[starts[escaped]]


def unpack_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids in consecutive words; pass the words of a few blocks to read only those."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, 1)[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    payload = words & np.uint64((1 << 60) - 1)
    for selector in range(len(COUNTS) - 1):
        rows = np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector] if len(rows) else 0):
            ids[starts[rows] + k] = (payload[rows] >> np.uint64(k * WIDTHS[selector])) & mask
    rows = np.flatnonzero(chosen == ESCAPE)
    ids[starts[rows]] = escapes[payload[rows].astype(np.int64)]
    return ids


def write_file(path: str, doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> None:
    """Write one file; ``path`` may name any store that pyarrow reaches."""
    words, offsets, escapes = pack_ids(ids)
    sizes = np.array([len(doc_ids), len(ids), len(offsets) - 1, len(words), len(escapes)], "<i8")
    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(name) as out:
        out.write(MAGIC)
        for part, kind in ((sizes, "<i8"), (doc_ids, "<i8"), (ends, "<i8"), (offsets, "<i8"), (escapes, "<u8"), (words, "<u8")):
            out.write(part.astype(kind, copy=False).tobytes())


def read_file(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document ids, ends, ids)`` of one file."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as f:
        data = f.read()
    if data[:8] != MAGIC:
        raise ValueError(f"{path} is not a token file")
    docs, n, blocks, words, escapes = np.frombuffer(data, "<i8", 5, 8).tolist()
    parts, at = [], 48
    for kind, size in (("<i8", docs), ("<i8", docs), ("<i8", blocks + 1), ("<u8", escapes), ("<u8", words)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += 8 * size
    ids = unpack_ids(parts[4], parts[3])
    if len(ids) != n:
        raise ValueError(f"{path} is damaged: {len(ids)} ids, not {n}")
    return parts[0], parts[1], ids


def write_corpus(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into token files in ``folder``, in ascending id order.

    Each text is followed by ``end_id``; null texts count as empty, rows without an id come
    first, repeated rows stay, other columns are ignored.  Returns the list of files
    (``file, part, place, n_docs, n_ids``); names sort in document order.  A task that is run
    again writes new files, and only those listed belong to the corpus.
    """
    spark = docs.sparkSession
    source = context_with_package(spark).broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_process(Encoder, source.value)
        part, place = TaskContext.get().partitionId(), 0
        names: list[np.ndarray] = []
        coded: list[bytes] = []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            ends = np.cumsum([len(c) // 4 for c in coded])
            file = f"{folder}/{part:06d}-{place:06d}-{uuid.uuid4().hex}.s8b"
            write_file(file, np.concatenate(names), ends, ids)
            return pa.record_batch({"file": [file], "part": [part], "place": [place], "n_docs": [len(coded)], "n_ids": [len(ids)]})

        size = 0
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch["text"]):
                names.append(doc_ids[first : first + len(texts)])
                new = [ids + end for ids in encoder.encode(texts.to_pylist())]
                coded += new
                size += sum(map(len, new)) // 4
                if size >= FILE_IDS:
                    yield flush()
                    names.clear()
                    coded.clear()
                    size, place = 0, place + 1
        if coded:
            yield flush()

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(write, "file string, part long, place long, n_docs long, n_ids long"))


def read_corpus(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the listed token files.

    ``start`` counts the ids of all documents before it; the checksum covers the document's ids
    as little-endian unsigned 32-bit integers.
    """
    spark = files.sparkSession
    context_with_package(spark)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    inside = Window.partitionBy("part").orderBy("place")
    placed = files.join(parts, "part").select(
        "file", (F.col("before") + F.sum("n_ids").over(inside) - F.col("n_ids")).alias("before")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist(), strict=True):
                doc_ids, ends, ids = read_file(file)
                starts = np.concatenate([[0], ends[:-1]])
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                        "start": starts + before,
                        "n_tokens": ends - starts,
                        "ids_crc32": np.array(sums, np.int64),
                    }
                )

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files under the shared folder and describe what they hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    definition = read_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    target = run_folder(spark, "token_files")
    return read_corpus(write_corpus(docs, definition, target))
