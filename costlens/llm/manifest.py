"""A dataset manifest that proves, for any document, that it is unchanged: Merkle trees in postorder logs.

Each document is a leaf; every language has a tree over its leaves by document id, and one more tree stands over the
roots of the languages. Eight consecutive nodes have one parent. Nodes are appended to a log in the order in which
they are completed, so a subtree is one unbroken piece of the log, and the place of any
node follows from the sizes of the subtrees before it, without a search or an index.

The work is dealt out in aligned subtrees of ``BLOCK`` leaves. One task builds a subtree's piece of the log, and a second
round builds the nodes above them; no task sees more than ``BLOCK`` leaves at a time, however many documents a
language has. Proofs are read off the pieces by position.

Defined results for odd input: a null column counts as ``-``. Documents without a language have a tree of their own, the
first. Rows that repeat an id are leaves of their own, in the order of their contents. Without documents there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.joins import maybe_broadcast
from costlens.plans.workspace import new_run_dir

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT ** LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_SIDE = pa.struct([("left", pa.string()), ("right", pa.string())])
_PIECE = "tree string, block long, leaves long, start long, nodes array<string>, root string"
_PATH = "tree string, i long, path array<struct<left: string, right: string>>"


def leaf_digest(columns: list[str] = FIELDS) -> Column:
    """SHA-256 of the columns, each as its byte count and value, so that no two rows read the same."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def position(level: int, index: int, leaves: int, levels: int | None = None) -> int:
    """Place in the log of node ``index`` of ``level``, in a tree (or aligned subtree of ``levels``) with so many leaves.

    All nodes that end with or before its last leaf are complete by then, except those above it that end with it.
    """
    levels = height(leaves) if levels is None else levels
    end = min((index + 1) * FANOUT ** level, leaves)
    upto = sum(-(-end // FANOUT ** k) for k in range(level + 1))
    return upto + sum((end - 1) // FANOUT ** k for k in range(level + 1, levels + 1)) - 1


def build(leaves: list[str], levels: int) -> list[str]:
    """The log of a subtree: every node after its children, the root last."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        add(_hash("".join(children)), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def paths(log: list[str], leaves: int, levels: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf, what stands left and right of it and its ancestors in their runs of siblings."""
    rows = [[log[position(level, k, leaves, levels)] for k in range(-(-leaves // FANOUT ** level))] for level in range(levels)]
    for i in range(leaves):
        path = []
        for row in rows:
            first = i - i % FANOUT
            path.append(("".join(row[first:i]), "".join(row[i + 1:first + FANOUT])))
            i //= FANOUT
        yield path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = _hash(f"{left}{leaf}{right}")
    return leaf


def _levels(leaves: int, of_tree: int) -> int:
    """Levels of an aligned subtree: all of them where the tree goes on above it."""
    return LEVELS if of_tree > BLOCK else height(leaves)


def _build_piece(table: pa.Table) -> pa.Table:
    table = table.sort_by("i")
    first, n = table["i"][0].as_py(), table["n"][0].as_py()
    log = build(table["digest"].to_pylist(), _levels(len(table), n))
    start = position(0, first, n)
    row = {"tree": table["tree"][0], "block": first // BLOCK, "leaves": n, "start": start, "nodes": log, "root": log[-1]}
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("start", pa.int64()), ("nodes", pa.list_(pa.string())), ("root", pa.string())])
    return pa.Table.from_pylist([row | {"tree": row["tree"].as_py()}], schema)


def _own_leaves(piece: dict) -> int:
    return min(BLOCK, piece["leaves"] - piece["block"] * BLOCK)


def _piece_paths(piece: dict) -> list[list[tuple[str, str]]]:
    """Paths from each leaf of a piece up to the root of everything."""
    leaves = _own_leaves(piece)
    above = [(side["left"], side["right"]) for side in piece["path"]]
    return [path + above for path in paths(piece["nodes"], leaves, _levels(leaves, piece["leaves"]))]


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.string()), ("i", pa.int64()), ("path", pa.list_(_SIDE))])
    for batch in batches:
        for piece in batch.to_pylist():
            rows = [{"tree": piece["tree"], "i": piece["block"] * BLOCK + k, "path": [dict(zip(("left", "right"), side)) for side in path]}
                    for k, path in enumerate(_piece_paths(piece))]
            yield pa.RecordBatch.from_pylist(rows, schema)


class Trees(NamedTuple):
    """The log pieces of several trees, by round, and each tree's root."""

    rounds: list[DataFrame]
    roots: DataFrame

    def with_paths(self, above: DataFrame) -> DataFrame:
        """The first round's pieces, each with the path from its root on; ``above`` has those of the trees' roots."""
        paths_above = None
        for pieces in reversed(self.rounds):
            done = pieces.filter(F.col("leaves") <= BLOCK).join(above.select("tree", "path"), "tree")
            if paths_above is not None:
                inner = pieces.filter(F.col("leaves") > BLOCK).join(paths_above.withColumnRenamed("i", "block"), ["tree", "block"])
                done = done.unionByName(inner)
            pieces = done
            paths_above = pieces.mapInArrow(_expand, _PATH)
        return pieces


def grow(leaves: DataFrame, most: int, folder: str) -> Trees:
    """Build a tree over each ``tree`` of ``leaves`` (tree, i, n, digest), none with more than ``most`` leaves."""
    spark, rounds, k = leaves.sparkSession, [], 0
    while True:
        leaves.groupBy("tree", F.floor(F.col("i") / BLOCK).alias("_block")).applyInArrow(_build_piece, _PIECE).write.parquet(f"{folder}/{k}")
        pieces = spark.read.parquet(f"{folder}/{k}")
        rounds.append(pieces)
        if most <= BLOCK:
            break
        most, k = -(-most // BLOCK), k + 1
        leaves = pieces.filter(F.col("leaves") > BLOCK).select(
            "tree", F.col("block").alias("i"), F.ceil(F.col("leaves") / BLOCK).alias("n"), F.col("root").alias("digest"))
    roots = [pieces.filter(F.col("leaves") <= BLOCK).select("tree", "root") for pieces in rounds]
    for more in roots[1:]:
        roots[0] = roots[0].union(more)
    return Trees(rounds, roots[0])


def numbered(rows: DataFrame, order: list[str], folder: str) -> tuple[DataFrame, int]:
    """Number the ``rows`` of each ``tree`` from 0 in ``i``, with their count in ``n``; also the largest count.

    Rows are sorted into ranges, so a tree with most of the rows is spread over tasks; only the number of rows in each range is added up.
    """
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "_at", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    part = F.shiftright("_at", 33)
    ranges = stored.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(Window.partitionBy("tree")).alias("n"))
    ranges.write.parquet(f"{folder}-ranges")
    ranges = rows.sparkSession.read.parquet(f"{folder}-ranges")
    most, count = ranges.agg(F.max("n"), F.count(F.lit(1))).first()
    found = stored.withColumn("_part", part).join(maybe_broadcast(ranges, count), ["tree", "_part"])
    return found.withColumn("i", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"), most or 0


class Manifest(NamedTuple):
    """``leaves``: tree, i, n, doc_id, copy and digest; ``pieces``: the log with the paths above; ``subroots`` and ``root``."""

    leaves: DataFrame
    pieces: DataFrame
    subroots: DataFrame
    root: str | None


def _copies(rows: DataFrame, digest: str) -> DataFrame:
    """Number the rows of an id, so that repeated ids can be told apart."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))


def build_manifest(documents: DataFrame) -> Manifest:
    """Build the trees over ``documents``; every part is stored in the shared checkpoint folder."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "manifest")
    # A leading sign keeps the tree without a language apart from one with an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = documents.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"))
    leaves, most = numbered(rows, ["doc_id", "digest"], f"{folder}/leaves")
    trees = grow(leaves, most, f"{folder}/trees")
    tops, count = numbered(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"], f"{folder}/roots")
    top = grow(tops, count, f"{folder}/top")
    found = top.roots.first()
    nothing = spark.createDataFrame([("", [])], "tree string, path array<struct<left: string, right: string>>")
    above = top.with_paths(nothing).mapInArrow(_expand, _PATH).join(tops.select("i", "name"), "i").select(F.col("name").alias("tree"), "path")
    trees.with_paths(above).write.parquet(f"{folder}/log")
    return Manifest(leaves, spark.read.parquet(f"{folder}/log"), trees.roots, found and found["root"])


def _prove(leaves: pa.Table, pieces: pa.Table) -> pa.Table:
    """Fold each presented leaf of a piece up to the root."""
    piece = pieces.to_pylist()[0]
    ways = _piece_paths(piece)
    proofs, roots = [], []
    for i, digest in zip(leaves["i"].to_pylist(), leaves["presented"].to_pylist()):
        path = ways[i % BLOCK]
        proofs.append(_hash("".join(left + right for left, right in path)))
        roots.append(digest and fold(digest, path))
    out = leaves.select(["tree", "doc_id", "digest"])
    return out.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(roots, pa.string()))


def verify(manifest: Manifest, presented: DataFrame) -> DataFrame:
    """Check ``presented`` documents, found by their id, against the manifest.

    Returns one row for each document of the manifest: its leaf, its language's subroot, the root, the digest of
    its proof, the root that follows from the presented document, and whether that is the true one. A
    document that isn't presented isn't verified.
    """
    shown = _copies(presented.select("doc_id", leaf_digest().alias("presented")), "presented")
    leaves = _copies(manifest.leaves.select("tree", "i", "doc_id", "digest"), "digest")
    same = leaves["doc_id"].eqNullSafe(shown["doc_id"]) & (leaves["copy"] == shown["copy"])
    asked = leaves.join(shown, same, "left").select("tree", "i", leaves["doc_id"], "digest", "presented")
    block = F.floor(F.col("i") / BLOCK).cast("long")
    proven = asked.groupBy("tree", block.alias("_block")).cogroup(manifest.pieces.groupBy("tree", "block")).applyInArrow(
        _prove, "tree string, doc_id long, digest string, proof_sha256 string, folded_root string")
    return proven.join(F.broadcast(manifest.subroots), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.lit(manifest.root).alias("root"), "proof_sha256",
        "folded_root", F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False)).alias("verified"))
