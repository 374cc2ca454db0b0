"""A manifest of a dataset as a Merkle tree, and proof that a row belongs to it.

Every row is hashed to a leaf.  The leaves of a source, in order of their ids, are hashed in runs
of 16 until one digest is left, and the digests of all sources are hashed in the same way to the
root.  The built levels are stored as node rows that name their parent.  A recursive query then
climbs from every leaf: it collects the digests beside the path and folds the row's hash, as found
now, with them.  Only an unchanged row arrives at the root.

The climb joins rows with nodes by address.  Near the root all rows would meet in a few nodes, so
these are stored once for every 4,096 consecutive leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.ranking import running_sums
from granary.session import cut_lineage

RUN_BITS = 4  # 16 digests make a node
BLOCK_HEIGHT = 3  # a block holds the 16 ** 3 leaves below a node of this height
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT run, folded, node, place, to_climb, CAST('' AS BINARY) AS beside FROM {runs}
  UNION ALL
  SELECT c.run,
         transform(c.folded, f -> unhex(sha2(lower(hex(concat(
           substring(n.digests, 1, 32 * c.place), f, substring(n.digests, 32 * c.place + 33)))), 256))),
         n.parent, n.place, c.to_climb - 1,
         concat(c.beside, substring(n.digests, 1, 32 * c.place), substring(n.digests, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON n.node = c.node
  WHERE c.to_climb > 0
)
SELECT run, folded, lower(hex(beside)) AS beside FROM climb WHERE to_climb = 0
"""


@dataclass(frozen=True)
class Manifest:
    """The stored tree.

    ``leaves`` has the given rows with the digest of their source's tree and where their path
    starts; ``nodes(node, parent, place, digests)`` names each node, its parent, its place there
    and the digests of its children.  ``root`` is the digest of all, null without rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _hash(digests: Column) -> Column:
    """SHA-256 of binary digests written as lowercase hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def row_hash(*columns: str) -> Column:
    """SHA-256, as binary, of the columns' values, each as its length in bytes, a colon and the value; ``-`` if null."""
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return sum(F.when(size > F.lit(1 << (RUN_BITS * k)), 1).otherwise(0) for k in range(15))


def _levels(leaves: DataFrame, keys: list[str], largest: int) -> list[DataFrame]:
    """The levels above ``leaves(*keys, size, place, digest)`` of all trees named by ``keys``.

    Each has a row per node: ``digests`` of its children and its own ``digest``.  ``place`` counts
    from 0 in its level, and ``size`` is the number of nodes there.
    """
    levels, below, size = [], leaves, largest
    while size > 1:
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: F.hex(c["digest"]))
        runs = (
            below.where("size > 1")
            .groupBy(*keys, F.ceil(F.col("size") / (1 << RUN_BITS)).alias("size"), F.shiftright("place", RUN_BITS).alias("place"))
            .agg(F.unhex(F.array_join(ordered, "")).alias("digests"))
        )
        below = cut_lineage(runs.withColumn("digest", _hash(F.col("digests"))))
        levels.append(below)
        size = -(-size >> RUN_BITS)
    return levels


def _address(height: Column, slot: Column, block: Column) -> Column:
    """Name of a node: its height, its number among the nodes of that height in a block, the block and the source."""
    return F.concat_ws("/", height, slot, block, "key")


def _source_nodes(level: DataFrame, height: int) -> DataFrame:
    """Node rows of one level of all source trees; nodes above several blocks stand once in each."""
    over = RUN_BITS * (BLOCK_HEIGHT - height)
    if over >= 0:
        found = level.withColumns({"block": F.shiftright("place", over), "slot": F.col("place").bitwiseAND((1 << over) - 1)})
    else:
        first = F.shiftleft("place", -over)
        last = F.least(first + (1 << -over), F.col("blocks")) - 1
        found = level.withColumns({"block": F.explode(F.sequence(first, last)), "slot": F.lit(0).cast("long")})
    # The topmost node of a source takes its place among the sources.
    beside = F.when(F.col("size") == 1, F.col("rank")).otherwise(F.col("place"))
    return found.select(
        _address(F.lit(height), F.col("slot"), F.col("block")).alias("node"),
        _address(F.lit(height + 1), F.shiftright("slot", RUN_BITS), F.col("block")).alias("parent"),
        beside.bitwiseAND((1 << RUN_BITS) - 1).cast("int").alias("place"),
        "digests",
    )


def build_manifest(rows: DataFrame) -> Manifest:
    """The tree over ``rows(doc_id, source, leaf, ...)``, where ``leaf`` is a binary digest.

    Leaves stand in order of ``doc_id`` (null first, equal ids by digest), sources in order of
    their UTF-8 bytes (null first).  Rows may repeat.  An empty table has no root.  Other columns
    stay with the leaves, but must not be called like those of the tree.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    placed = running_sums(rows.withColumn("key", key), order, {"place": F.lit(1)}, ["key"])
    placed = cut_lineage(placed.withColumn("place", F.col("place") - 1))
    sizes = placed.groupBy("key").agg(F.count("*").alias("size"))
    trees = running_sums(sizes, [F.col("key")], {"rank": F.lit(1)}).withColumn("rank", F.col("rank") - 1)
    trees = cut_lineage(trees.withColumn("blocks", F.shiftright(F.col("size") - 1, RUN_BITS * BLOCK_HEIGHT) + 1))
    n_trees, largest = trees.agg(F.count("*"), F.max("size")).first()

    leaves = placed.join(trees, "key")
    levels = _levels(leaves.withColumnRenamed("leaf", "digest"), ["key", "rank", "blocks"], largest or 0)
    tops = leaves.where("size = 1").select("key", "rank", F.col("leaf").alias("digest"))
    for level in levels:
        tops = tops.unionByName(level.where("size = 1").select("key", "rank", "digest"))
    tops = cut_lineage(tops)
    above = _levels(tops.select(F.lit(n_trees).cast("long").alias("size"), F.col("rank").alias("place"), "digest"), [], n_trees)

    nodes = [_source_nodes(level, height) for height, level in enumerate(levels, 1)]
    blocks = trees.select("key", "rank", _height(F.col("size")).alias("height"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    for k, level in enumerate(above, 1):
        met = blocks.withColumn("place", F.shiftright("rank", RUN_BITS * k)).join(level, "place")
        nodes.append(
            met.select(
                _address(F.col("height") + k, F.lit(0), F.col("block")).alias("node"),
                _address(F.col("height") + k + 1, F.lit(0), F.col("block")).alias("parent"),
                F.col("place").bitwiseAND((1 << RUN_BITS) - 1).cast("int").alias("place"),
                "digests",
            )
        )
    stored = None
    for part in nodes:
        stored = part if stored is None else stored.unionByName(part)
    if stored is None:
        stored = rows.sparkSession.createDataFrame([], "node string, parent string, place int, digests binary")
    root = (above[-1] if above else tops).select(F.lower(F.hex("digest"))).first()
    low = F.col("place").bitwiseAND((1 << (RUN_BITS * BLOCK_HEIGHT)) - 1)
    lone = F.col("size") == 1
    beside = F.when(F.col("size") <= 1 << RUN_BITS, F.col("rank")).otherwise(F.shiftright("place", RUN_BITS))
    kept = leaves.join(tops.select("key", F.col("digest").alias("subroot")), "key").select(
        *rows.columns,
        "subroot",
        F.col("place").bitwiseAND((1 << RUN_BITS) - 1).cast("int").alias("member"),
        F.struct(
            F.concat_ws("/", F.shiftright("place", RUN_BITS), "key").alias("run"),
            lone.alias("lone"),
            _address(F.when(lone, 1).otherwise(2), F.shiftright(low, 2 * RUN_BITS), F.shiftright("place", RUN_BITS * BLOCK_HEIGHT)).alias("node"),
            beside.bitwiseAND((1 << RUN_BITS) - 1).cast("int").alias("place"),
            (F.greatest(_height(F.col("size")) - 1, F.lit(0)) + len(above)).alias("to_climb"),
        ).alias("path"),
    )
    return Manifest(cut_lineage(kept), cut_lineage(stored), root[0] if root else None)


def climb(manifest: Manifest, found: str) -> DataFrame:
    """Leaves with ``folded_root``, ``proof_sha256`` and ``verified``: does the digest in column ``found`` lead to the root?

    ``proof_sha256`` is the SHA-256 of the digests beside the path, from the leaf upwards.  The up
    to 16 leaves of a run share their path from the second level on, so they climb side by side in
    one row, each with its own hash, and the digests beside that path are collected once.
    """
    spark = manifest.leaves.sparkSession
    kept = [c for c in manifest.leaves.columns if c not in ("member", "path")]
    member = F.struct("member", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex(found)).alias("found"), F.struct(*kept).alias("row"))
    runs = manifest.leaves.groupBy("path").agg(F.array_sort(F.collect_list(member), lambda a, b: a["member"] - b["member"]).alias("members"))
    runs = cut_lineage(runs.select("path.*", "members", F.array_join("members.leaf", "").alias("digests")))

    def others(at: Column, between: Column) -> Column:
        """The digests of a run as text, with ``between`` in place of one of them."""
        after = F.substring("digests", at * 64 + 65, F.length("digests"))
        return F.concat(F.substring("digests", F.lit(1), at * 64), between, after)

    folded = F.transform("members", lambda m: F.unhex(F.when(F.col("lone"), m["found"]).otherwise(F.sha2(others(m["member"], m["found"]), 256))))
    limit = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, -1)  # the query ends at the root, however many rows climb
    try:
        start = runs.select("run", folded.alias("folded"), "node", "place", "to_climb")
        arrived = cut_lineage(spark.sql(CLIMB_SQL, runs=start, nodes=manifest.nodes))
    finally:
        spark.conf.unset(_ROW_LIMIT) if limit is None else spark.conf.set(_ROW_LIMIT, limit)
    root = F.lit(manifest.root).cast("string")
    each = runs.join(arrived, "run").select("digests", "folded", "beside", F.posexplode("members").alias("at", "m"))
    proof = F.concat(others(F.col("at"), F.lit("")), "beside")
    return each.select(
        "m.row.*", F.lower(F.hex(F.col("folded")[F.col("at")])).alias("folded_root"), F.sha2(proof, 256).alias("proof_sha256")
    ).withColumns({"root": root, "verified": F.col("folded_root") == root})


def verify_documents(recorded: DataFrame, found: Column) -> DataFrame:
    """Build the manifest of ``recorded`` documents and check the texts as they are ``found`` now.

    ``found`` gives a row's text today.  Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified`` per row; all but the last two describe the recorded state.  Any value
    may be null and rows may repeat; an empty table gives an empty result.  Columns beside the
    five that are hashed (``COLUMNS``) are ignored.
    """
    now = recorded.select(*COLUMNS, found.alias("now"))
    changed = F.when(F.col("now").eqNullSafe(F.col("text")), F.col("leaf")).otherwise(row_hash(*COLUMNS[:-1], "now"))
    rows = now.withColumn("leaf", row_hash(*COLUMNS)).withColumn("found", changed)
    checked = climb(build_manifest(rows.select("doc_id", "source", "leaf", "found")), "found")
    return checked.select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), "root", "proof_sha256", "folded_root", "verified"
    )
