"""Pack documents into training sequences of a fixed length with few gaps.

Documents are encoded and cut into pieces of at most one sequence.  Pieces are spread over
groups, and each group is packed by best-fit decreasing.  A lower bound from dual feasible
functions then tells whether the group's number of sequences is certainly the least.  Groups
with a gap to their bound exchange pieces and are packed again; the better packing stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.encoding import Encoder, per_process, read_tokenizer, release
from granary.llm.shipping import context_with_package
from granary.llm.words import slices
from granary.session import cut_lineage

SEQUENCES_PER_GROUP = 8192
EXCHANGES = 3


def cut_pieces(docs: DataFrame, definition: str, size: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids and ``end_id``, cut every ``size``."""
    source = context_with_package(docs.sparkSession).broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_process(Encoder, source.value)
        for batch in batches:
            row, pieces = 0, []
            for _, texts in slices(batch["text"]):
                for ids in encoder.encode(texts.to_pylist()):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        pieces.append((row, k, at // 4, len(part) // 4, zlib.crc32(part)))
                    row += 1
            rows, *columns = np.array(pieces, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(rows)), columns[0].astype(np.int32), *columns[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins that items need.

    For each k up to half a bin, items longer than ``size - k`` count as a whole bin, items
    shorter than k as nothing, the rest by their length: a dual feasible function.
    """
    count = np.bincount(lengths, minlength=size + 1)
    volume = np.cumsum(count * np.arange(size + 1))
    items = np.cumsum(count)
    k = np.arange(1, size // 2 + 1)
    whole = items[size] - items[size - k]
    middle = volume[size - k] - volume[k - 1]
    return int(max(-(-int(volume[size]) // size), *(whole - (-middle // size)), 0))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """``(bin, offset, number of bins)`` of items by best-fit decreasing."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]  # open bins by the room they have left
    some, opened = 0, 0  # bit r of some: a bin with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = some >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, at, opened = size, opened, opened + 1
        bins[item], offsets[item] = at, size - left
        if left > length:
            room[left - length].append(at)
            some |= 1 << (left - length)
    return bins, offsets, opened


def pack(pieces: DataFrame, size: int, per_group: int = SEQUENCES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    Every row is placed once, repeated rows too; an empty table stays empty.  Groups hold about
    ``per_group`` sequences, so no task sees more than a fixed share of a large corpus.
    """
    context_with_package(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                           F.lit(0).cast("long").alias("gap"), F.lit(0).cast("long").alias("used")).schema

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        release()
        lengths = rows["length"].to_numpy()
        bins, offsets, used = best_fit(lengths, size)
        gap = used - fewest_bins(lengths, size)
        return rows[columns].assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets, gap=gap, used=used)

    def packed(rows: DataFrame, first: int, groups: int, salt: int) -> DataFrame:
        group = F.lit(first) + F.pmod(F.xxhash64(*columns, F.lit(salt)), F.lit(groups))
        return cut_lineage(rows.select(*columns, group.alias("_group")).groupBy("_group").applyInPandas(pack_group, schema))

    def sequences(rows: DataFrame) -> tuple[int, int]:
        """Groups, and sequences in them."""
        per = rows.groupBy((F.col("sequence_id") / 2**32).cast("long").alias("g")).agg(F.first("used").alias("used"))
        got = per.agg(F.count("g"), F.coalesce(F.sum("used"), F.lit(0))).first()
        return got[0], got[1]

    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, -(-total // (size * per_group)))
    current, done, first = packed(pieces, 0, groups, 0), [], groups
    for salt in range(1, EXCHANGES + 1):
        open_rows = current.where("gap > 0")
        n, used = sequences(open_rows)
        if n < 2:
            break
        again = packed(open_rows, first, n, salt)
        first += n
        if sequences(again)[1] >= used:
            break
        done.append(current.where("gap = 0"))
        current = again
    for rows in done:
        current = current.unionByName(rows)
    return current.select(*columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, size: int = 4096) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens of the lower-case 49k vocabulary."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_dir, size)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 4096) -> DataFrame:
    """Where each piece of each document goes; null texts count as empty and take one token."""
    definition = read_tokenizer(tokenizer_dir, "word_bpe_49k.json")
    return pack(cut_lineage(cut_pieces(docs, definition, size, end_id=1)), size)
