"""Find credentials in texts, and tell them from other long strings with a random forest.

Candidates are long runs of letters, digits and key symbols that hold a digit, and whatever is
assigned to a credential name or stands as the password of an address.  The forest judges every
candidate by its length, its changes between letters, digits and symbols, how far common words
cover it, whether it is part of a path, and the words around it.  It learns from labelled findings.
Everything here is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.labelled_findings import DICTIONARY, labelled_findings
from granary.session import cut_lineage

MASK = "[secret]"
SHORT = 12  # shorter credentials may also be words, so they are masked only where they were found
_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_\- ]?key|access[_\- ]?key|secret[_\- ]?key)"
_SET = r"[\"']?\s{0,2}[:=]\s{0,2}"
CANDIDATE = "|".join(
    [
        rf"(?<=[\"'])(?<=[:=]\s{{0,2}}[\"'])(?<={_NAME}{_SET}[\"'])[^\"'\r\n]{{4,}}+(?=[\"'])",
        r"\beyJ[\w\-]{5,}+\.[\w\-]{5,}+(?:\.[\w\-]++)?",
        rf"(?<=[:=\s])(?<=[:=]\s{{0,2}})(?<={_NAME}{_SET})[^\s\"'<>,;&]{{4,}}+",
        r"(?<=:)(?<=://[^\s/:@]{0,1000}:)[^\s/@]{3,}+(?=@)",
        r"(?<=\s)(?<=(?i:authorization)[\"']?\s{0,2}[:=]\s{0,2}[\"']?(?i:bearer|basic|token)\s)[\w.~+/\-]{6,}+",
        r"\b(?=[A-Za-z_+/\-]*+[0-9])[A-Za-z0-9_+/\-]{12,}+",
    ]
)
CREDENTIAL_WORD = r"(token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth|credential|bearer)"
HARMLESS_WORD = r"\b(sha-?\d{0,3}|md5|commit|checksum|digest|hash|uuid|guid|etag|phone|order|card|version|example)\b"


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start, found, before, after``: every candidate, its place and the text around it."""
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", found.alias("all"), F.split("text", CANDIDATE, -1).alias("between")
    )
    places = rows.select("*", F.posexplode("all").alias("place", "found"))

    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0), lambda n, part: n + F.length(part))

    start = total(F.slice("between", F.lit(1), F.col("place") + 1)) + total(F.slice("all", F.lit(1), F.col("place")))
    return places.select(
        "doc_id",
        start.alias("start"),
        "found",
        F.right(F.element_at("between", F.col("place") + 1), F.lit(40)).alias("before"),
        F.left(F.element_at("between", F.col("place") + 2), F.lit(20)).alias("after"),
    )


def features() -> dict[str, Column]:
    """What the forest sees of a candidate and of the text around it."""
    found, before, after = F.col("found"), F.lower("before"), F.col("after")
    length = F.length(found).cast("double")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(found, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    words = F.transform(F.regexp_extract_all(found, F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0)), F.length)
    by_length = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    near = r"[^.!?]{0,12}$"
    return {
        "length": length,
        "class_changes": F.length(classes) / length,
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower(found), by_length, "")) / length,
        "in_path": (before.rlike(r"[/.\\]$") | after.rlike(r"^[/\\]|^\.[a-z]") | found.contains("/")).cast("double"),
        "credential_word": before.rlike(CREDENTIAL_WORD + near).cast("double"),
        "harmless_word": before.rlike(HARMLESS_WORD + near).cast("double"),
        "assigned": before.rlike(CREDENTIAL_WORD + r"[\"']?\s*[:=]\s*[\"']?$").cast("double"),
        "closely": before.rlike(r"=\s*[\"']?$|[\"']$").cast("double"),
        "in_address": (before.rlike(r":$") & after.startswith("@")).cast("double"),
        "bearer": before.rlike(r"(bearer|basic|token)\s$").cast("double"),
        "reference": found.rlike(r"^(\$\{|\$\(|\{\{|%\(|\$[A-Z_]+$)|^[a-z_]+[._][\w.]*(\(\w*\)|\[\w*\])?$").cast("double"),
        "digit_share": F.regexp_count(found, F.lit("[0-9]")) / length,
        "distinct_share": F.size(F.array_distinct(F.split(F.lower(found), ""))) / length,
        "longest_word": F.coalesce(F.array_max(words), F.lit(0)).cast("double"),
        "vowel_share": F.regexp_count(F.lower(found), F.lit("[aeiou]")) / length,
        "separator_share": F.regexp_count(found, F.lit(r"[_/\-]")) / length,
    }


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the forest on findings ``(found, before, after)`` with a ``label`` of 0 or 1."""
    forest = RandomForestClassifier(featuresCol="features", numTrees=30, maxDepth=10, seed=5)
    stages = [VectorAssembler(inputCols=list(features()), outputCol="features"), forest]
    return Pipeline(stages=stages).fit(labelled.withColumns(features()))


def judge(found: DataFrame, model: PipelineModel) -> DataFrame:
    """``found`` with ``score``, the probability that it is a credential."""
    scored = model.transform(found.withColumns(features()))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, secret, score``: the credentials in ``docs(doc_id, text)``.

    ``start`` counts characters from 0, and ``score`` is the forest's probability, at least 0.5.
    ``labelled`` holds findings to learn from (``found, before, after, label``); without it, the
    forest learns from made-up ones.  Null and empty texts hold nothing, repeated rows are reported
    each, and other columns are ignored.
    """
    examples = labelled_findings(docs.sparkSession) if labelled is None else labelled
    judged = judge(cut_lineage(candidates(docs)), train(cut_lineage(examples)))
    return judged.where("score >= 0.5").select("doc_id", "start", F.col("found").alias("secret"), "score")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``[secret]``; no row is dropped.

    Findings are joined back by a digest of the id and the text, so rows without an id are masked too.
    """
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.col("doc_id").cast("string"), "text"), 256))
    keyed = docs.withColumn("_row", F.when(F.col("text").isNotNull(), digest))
    found = find_secrets(keyed.select(F.col("_row").alias("doc_id"), "text"))
    place = F.struct("start", F.length("secret").alias("n"), F.col("secret").alias("s"))
    secrets = found.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_set(place).alias("_secrets"))
    last_first = F.reverse(F.array_sort("_secrets"))
    masked = F.aggregate(last_first, F.col("text"), lambda text, s: F.overlay(text, F.lit(MASK), s["start"] + 1, s["n"]))
    long = F.array_distinct(F.transform(F.filter("_secrets", lambda s: s["n"] >= SHORT), lambda s: F.struct(s["n"], s["s"].alias("s"))))
    masked = F.aggregate(F.reverse(F.array_sort(long)), masked, lambda text, s: F.replace(text, s["s"], F.lit(MASK)))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked)
    return keyed.join(secrets, "_row", "left").withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
