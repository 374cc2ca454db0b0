"""Remove lines that many documents share, such as menus, licence headers and footers.

Lines are compared by a normalised key.  A key that enough documents hold is kept in one of
them, the document of the largest id; everywhere else all its lines go, and what is left of a
text is put together again in order.  All row work is done by Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import cut_lineage

EDGES = " \t\n\x0b\x0c\r"
FREQUENT_SHARE = 10_000
_KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case; other letters stay as they are."""
    stripped = F.btrim(line, F.lit(EDGES))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_hash() -> Column:
    """Tells apart rows that share an id; rows equal in both lose the same lines anyway."""
    return F.xxhash64("text")


def _keyed_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """``doc_id, row, at, key_a, key_b`` of every line that is long enough; the key is hashed to 128 bits."""
    lines = docs.select("doc_id", _row_hash().alias("row"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    keyed = lines.select("doc_id", "row", "at", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= least_length).select(
        "doc_id", "row", "at", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit("second half"), "key").alias("key_b")
    )


def _lines_to_drop(docs: DataFrame, least_length: int, least_docs: int) -> DataFrame:
    """``doc_id, row, cuts``: the places, ascending from 0, of the lines that each text loses."""
    keyed = cut_lineage(_keyed_lines(docs, least_length))
    document = F.struct("doc_id")
    shared = cut_lineage(
        keyed.groupBy(*_KEY)
        .agg(F.count_distinct(document).alias("n_docs"), F.count("*").alias("n_lines"), F.max(document).alias("keeper"))
        .where(F.col("n_docs") >= least_docs)
    )
    # Keys with more than a ten-thousandth of all lines are fewer than 10,000, so they fit a
    # broadcast.  The other keys are joined by a shuffle, in which none of them is heavy.
    frequent = F.broadcast(shared.where(F.col("n_lines") * FREQUENT_SHARE > keyed.count()))
    rare = keyed.join(frequent, _KEY, "left_anti").join(shared, _KEY)
    found = keyed.join(frequent, _KEY).unionByName(rare).where(F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) == F.lit(False))
    return found.groupBy("doc_id", "row").agg(F.sort_array(F.collect_set("at")).alias("cuts"))


def without_common_lines(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` with common lines removed from ``text``, and ``n_lines`` and ``n_dropped`` per row.

    A line counts if its key has at least ``least_length`` characters and at least ``least_docs``
    documents hold it; it stays in the document of the largest ``doc_id`` only, as often as it
    stands there.  ``n_lines`` counts the lines before.  Rows with the same id are one document,
    and so are all rows without an id, which rank below every other.  Null and empty texts are
    one empty line and come back empty.  Columns that are already called ``n_lines`` or
    ``n_dropped`` are replaced; all others stay.  An empty table gives an empty table.
    """
    cuts = _lines_to_drop(docs.select("doc_id", "text"), least_length, least_docs)
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), _row_hash().alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("row"))
    split = whole.join(cuts, same, "left").select(
        "doc", _lines(F.col("doc.text")).alias("lines"), F.coalesce("cuts", F.array().cast("array<int>")).alias("cuts")
    )
    # What stays are the runs of lines between two cuts.
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda at: at + 1))
    ends = F.concat("cuts", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 1, b - a)))
    new = {
        "text": F.array_join(kept, "\n"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.size("cuts").cast("long"),
    }
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return split.select(
        *[new[c].alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in others],
        *[new[c].alias(c) for c in ("n_lines", "n_dropped")],
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove common lines from all documents; a checksum stands for each text that is left."""
    left = without_common_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.*, coalesce(c.keeper <> k.doc_id, false) AS dropped FROM keyed k LEFT JOIN common c USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
