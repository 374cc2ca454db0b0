"""Line removal, importance resampling and the dataset manifest against plain Python, on rows made here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from granary.llm import importance, line_dedup, merkle

FOOTER = "Copyright by the makers of this test"
LINES = [FOOTER, f"  {FOOTER.upper()}\t", "short", "ÉCOLE ouverte tous les jours", "école ouverte tous les jours", "École Ouverte tous les jours", "", "one of its kind, found only here"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int, n: int) -> list[tuple]:
    """Documents with nulls, empty and repeated rows and one very long text; made up for the tests."""
    draw = random.Random(seed)
    texts = ["\n".join(draw.choices(LINES, k=draw.randint(1, 6))) for _ in range(n)] + [None, "", "\n\n", FOOTER]
    texts.append("\n".join(f"line number {i} of a long text" if i % 3 else FOOTER for i in range(30_000)))
    return [(i, draw.choice(["web", "books", None, ""]), "en", len(t or ""), t) for i, t in enumerate(texts)]


# ------------------------------------------------------------ lines

def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def kept_lines(rows: list[tuple[int, str | None]]) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(k := key_of(x)) < 20 or len(holders[k]) < 3 or max(holders[k]) == own]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_common_lines_stay_in_one_document(spark):
    rows = [(r[0], r[4]) for r in odd_texts(1, 40)]
    rows += [rows[3], rows[3], (None, FOOTER), (None, None), (7, f"{FOOTER}\nanother text of the same id")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, n_lines int, at string")
    found = line_dedup.without_common_lines(docs)
    assert found.columns == ["doc_id", "text", "at", "n_lines", "n_dropped"]
    assert sorted((tuple(r) for r in found.drop("at").collect()), key=repr) == kept_lines(rows)


def test_lines_of_no_documents(spark):
    assert line_dedup.without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents_lose_the_lines_that_sql_finds(spark, data_root, name):
    folder = os.path.join(data_root, name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    found = sorted(tuple(r) for r in line_dedup.document_lines(spark, folder).collect())
    assert found == sorted(con.execute(line_dedup.COMMON_LINES_SQL).fetchall())


def test_line_removal_runs_no_python_workers(spark, data_root):
    plan = line_dedup.document_lines(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


# ------------------------------------------------------------ importance

def features_of(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [r for i, w in enumerate(words) for r in (w, " ".join(words[i : i + 2]))[: 1 + (i + 1 < len(words))]]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def ranked(rows: list[tuple[int, str | None]], target: list[str | None], percent: int, least_words: int) -> list[tuple]:
    features = {i: features_of(t) for i, t in rows}
    s, t = Counter(b for f in features.values() for b in f), Counter(b for x in target for b in features_of(x))
    ns, nt = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (ns + 10_000) / ((s[b] + 1) * (nt + 10_000)))) for b in range(10_000)]
    out = {}
    for i, found in features.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((r for r in out.values() if r[1] >= 2 * least_words - 1), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(fit[: len(fit) * percent // 100], 1)}
    return [(*out[i], ranks.get(i)) for i, _ in rows]


def test_importance_equals_plain_python(spark):
    draw = random.Random(4)
    words = ["Wheat", "rice", "ÉTÉ", "été", "x" * 9000, "42", "日本", "a", "b", "grain-price", "İ", "can't", "\x00", "fin."]
    rows = [(i, draw.choice([" ", "  ", "\n"]).join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "..."), (303, rows[5][1])]
    target = ["Rice and wheat, 42 grain prices", None, "", "été"]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int").repartition(5)
    found = importance.rank_by_importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 8)
    assert sorted(tuple(r) for r in found.collect()) == ranked(rows, target, 30, 8)


def test_scan_does_not_depend_on_what_the_dictionary_holds():
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(9000)]
    texts = [" ".join(draw.choices(vocabulary, k=300)) for _ in range(120)] + ["", None]
    learning, small = importance.WordDictionary(), importance.WordDictionary(500)
    for _ in range(3):
        for dictionary in (learning, small):
            found = importance.text_buckets(dictionary, pa.array(texts, pa.string()))
            assert [np.frombuffer(v.as_buffer(), "<u2").tolist() for v in found] == [features_of(t) for t in texts]
    assert len(small.words) <= 500 < len(learning.words)


def test_importance_of_repeated_and_unnamed_rows_and_empty_tables(spark):
    text = "enough words to take part in the draw of this small test"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    none = docs.limit(0).select("text")
    found = importance.rank_by_importance(docs, none, 100, 5).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4] and {r["doc_id"] for r in found} == {1, None}
    assert importance.rank_by_importance(docs.limit(0), none).count() == 0
    assert importance.resample(docs.where("doc_id = 1").limit(1), none, 100, least_words=5).columns == ["doc_id", "text"]


# ------------------------------------------------------------ manifest

def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top digest, and for each leaf the digests before and after its path on every level."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(a, min(a + 16, len(level))) for a in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf].append(([level[j] for j in run if j < k], [level[j] for j in run if j > k]))
        owners = [[x for k in run for x in owners[k]] for run in runs]
        level = [digest(*[level[k] for k in run]) for run in runs]
    return level[0], paths


def checked(rows: list[tuple], now: list[str | None]) -> list[tuple]:
    sources = defaultdict(list)
    for row, text in zip(rows, now, strict=True):
        sources[row[1]].append((row, (*row[:4], text)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0][0] is not None, r[0][0] or 0, leaf_of(r[0])))
        trees[name] = climb([leaf_of(r[0]) for r in sources[name]])
    root, above = climb([trees[n][0] for n in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        subroot, paths = trees[name]
        for (row, changed), path in zip(sources[name], paths, strict=True):
            folded = leaf_of(changed)
            for before, after in path + upper:
                folded = digest(*before, folded, *after)
            proof = digest(*[x for before, after in path + upper for x in before + after])
            out.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_height", [1, 3])
def test_manifest_finds_altered_texts(spark, monkeypatch, block_height):
    monkeypatch.setattr(merkle, "BLOCK_HEIGHT", block_height)
    draw = random.Random(3)
    rows = [(i, draw.choice(["web"] * 9 + ["books", None, "", "é"]), draw.choice(["en", None]), i % 7 or None, f"Text {i}") for i in range(700)]
    rows += [(i, f"source {i}", "en", 1, None) for i in range(700, 730)] + [rows[0], rows[0], (None, "web", None, None, "X"), (None, None, None, None, None)]
    found = merkle.verify_documents(documents(spark, rows).withColumn("node", F.lit("x")), F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    now = [t.lower() if t and i is not None and i % 5 == 0 else t for i, _, _, _, t in rows]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == checked(rows, now)


@pytest.mark.parametrize("n", [0, 1, 2, 17])
def test_manifest_of_few_documents(spark, n):
    rows = [(i, "web", "en", 1, "T") for i in range(n)]
    found = merkle.verify_documents(documents(spark, rows), F.col("text"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == (checked(rows, ["T"] * n) if n else [])


def test_climb_leaves_the_session_as_it_was(spark):
    before = spark.conf.get("spark.sql.cteRecursionRowLimit", None)
    merkle.verify_documents(documents(spark, odd_texts(2, 20)), F.col("text"))
    assert spark.conf.get("spark.sql.cteRecursionRowLimit", None) == before
