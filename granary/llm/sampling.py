"""Held-out splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str, folds: int = 5) -> Column:
    """True for the rows kept out of training: one fold by the checksum of the id as text.

    Rows without an id are never trained on.
    """
    checksum = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % folds == 0, F.lit(True))


def at_most(rows: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """A reproducible sample of about ``most`` rows per value of ``by``, all rows if there are fewer.

    ``by`` must have few values (labels, languages): their shares go to every task, so that a value
    that most rows have is not gathered in one.
    """
    shares = rows.groupBy(by).agg(F.least(F.lit(1.0), F.lit(float(most)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(shares), by).where(draw < F.col("_share")).drop("_share")
