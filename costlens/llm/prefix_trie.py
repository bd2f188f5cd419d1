"""A trie of conversations: which share their first turns, and what their common prefixes would save.

Every distinct beginning of a conversation is a node, found by a digest of its turns; the textless root is the beginning of all.
Nodes are counted by aggregation. Sums over subtrees are accumulated in shards: a shard numbers the distinct digests of its
conversations with a minimal perfect hash, verified against the stored digests, scatters the nodes' values into flat
arrays and adds them up from the deepest nodes to the root through an array of parents. Each node's value is
scattered in one shard only, that of its smallest conversation, so the shards' sums add up to the whole.

Defined results for odd input: a null role or text is empty. Turns are ordered by turn, nulls first; turns
with the same number by their content. Conversations without turns belong to the root. A conversation's
turns, as digests, are handled by one task; any number of conversations may share a beginning. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.plans.workspace import new_run_dir

#: Rows from which a shard ends, at the next conversation.
SHARD_ROWS = 400_000
NODE = ["x1", "x2"]
PARENT = ["p1", "p2"]
WORD = r"[^\x20\x09-\x0D]+"
_SUMS = "x1 long, x2 long, n_leaves long, saved_tokens long"
_ENDS = "x1 long, x2 long, ends_sha256 string"


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another spread of the digests for each level."""
    mixed = (keys[:, 0] ^ np.uint64(0x9E3779B97F4A7C15 * (2 * level + 1) & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93) + keys[:, 1]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(16)


class SlotTable:
    """A minimal perfect hash of distinct digests: each has a slot of its own, and no slot is empty.

    Digests that are alone in their place on a level are numbered there; the others go on to the next level. The
    digest is stored in its slot, so a foreign one is recognised (slot -1).
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, taken = np.empty_like(keys), [], 0
        while len(keys):
            size = 2 * len(keys)
            at = (_mixed(keys, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            slot = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            placed = alone[at]
            self.keys[slot[at[placed]]] = keys[placed]
            self.levels.append(slot)
            taken, keys = taken + int(placed.sum()), keys[~placed]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, slot in enumerate(self.levels):
            at = slot[(_mixed(keys[left], level) % np.uint64(len(slot))).astype(np.int64)]
            right = (at >= 0) & (self.keys[at] == keys[left]).all(axis=1)
            found[left[right]] = at[right]
            left = left[~right]
        return found


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depth: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``nodes`` of a shard and the sums of ``values`` over their subtrees.

    Rows of one node add up. The root and every other node's parent must be in the shard.
    """
    order = np.lexsort(nodes.T)
    new = np.r_[True, (nodes[order][1:] != nodes[order][:-1]).any(axis=1)]
    table = SlotTable(nodes[order][new])
    slot = table.slots(nodes)
    parent, level = np.full(len(table.keys), -1), np.zeros(len(table.keys), np.int64)
    parent[slot], level[slot] = table.slots(parents), depth
    sums = np.zeros((len(table.keys), values.shape[1]), np.int64)
    np.add.at(sums, slot, values)
    by_depth = np.argsort(level, kind="stable")
    starts = np.r_[np.flatnonzero(np.diff(level[by_depth], prepend=-1)), len(by_depth)]
    for first, last in zip(starts[-2:0:-1], starts[:0:-1]):
        deepest = by_depth[first:last]
        np.add.at(sums, parent[deepest], sums[deepest])
    return table.keys, sums


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each shard: a run of whole conversations from one partition, which comes sorted by conversation."""
    def summed(rows: np.ndarray) -> pa.RecordBatch:
        rows = np.vstack([np.zeros_like(rows[:1]), rows])  # the root
        keys = rows[:, 1:5].view(np.uint64)
        nodes, sums = subtree_sums(keys[:, :2], keys[:, 2:], rows[:, 5], rows[:, 6:])
        kept = sums.any(axis=1)
        columns = [*nodes[kept].view(np.int64).T, *sums[kept].T]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["x1", "x2", "n_leaves", "saved_tokens"])

    waiting, count = [], 0
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(np.column_stack([c.to_numpy() for c in batch.columns]))
        count += len(batch)
        if count >= SHARD_ROWS:
            rows = np.concatenate(waiting)
            end = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if end:
                yield summed(rows[:end])
            waiting, count = [rows[end:]], len(rows) - end
    if count:
        yield summed(np.concatenate(waiting))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lists of ids, which come in order; only one list is held at a time."""
    node, digest = None, None
    schema = pa.schema([("x1", pa.int64()), ("x2", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for x1, x2, ids in zip(*(batch[c].to_pylist() for c in ("x1", "x2", "ids"))):
            if (x1, x2) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x1, x2), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else ([], [], []), schema)], schema=schema)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, digest.hexdigest()), schema)], schema=schema)


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row for each turn: its node, the node before, its words, and whether the conversation ends with it.

    A node's digest joins those of its turns, each taken with its place, so it is a running aggregate over the conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("t1"), F.xxhash64(F.lit(2), text, role).alias("t2"),
                          F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "t1", "t2")
    placed = hashed.withColumn("depth", F.row_number().over(order))
    placed = placed.withColumns({c: F.xxhash64(F.lit(k), "depth", f"t{k}") for k, c in ((1, "t1"), (2, "t2"))})
    walked = Window.partitionBy("conv_id").orderBy("depth")
    path = placed.withColumns({f"x{k}": F.bit_xor(f"t{k}").over(walked.rowsBetween(Window.unboundedPreceding, 0)) for k in (1, 2)})
    return path.select("conv_id", F.col("depth").cast("long").alias("depth"), *NODE, *[F.col(f"x{k}").bitwiseXOR(F.col(f"t{k}")).alias(f"p{k}") for k in (1, 2)],
                       "words", F.lead("depth").over(walked).isNull().alias("last"))


def _ends(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node, the digest of the conversations that end there."""
    turnless = conversations.join(paths.filter("last").select("conv_id"), "conv_id", "left_anti")
    ends = paths.filter("last").select(*NODE, "conv_id").union(turnless.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    # Ids are joined in ranges first, so that a node with very many conversations is a few long lists.
    lists = ends.groupBy(*NODE, F.shiftright("conv_id", 12).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInArrow(_hash_ends, _ENDS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list the conv_id of further ones without turns. A node is named by its smallest member, ``conv_id``, and
    its ``depth``. ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and childless nodes of its subtree. ``saved_tokens``
    adds up, over its subtree, the words that the members beyond the first repeat. ``ends_sha256`` covers the ids of the
    conversations that end at it.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "trie")
    turn_paths(turns).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    every = paths.filter("depth = 1").select("conv_id")
    every = every if conversations is None else every.union(conversations.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    nodes = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                                     F.max("words").alias("words"), *[F.max(c).alias(c) for c in PARENT])
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    top = root.selectExpr("0L as x1", "0L as x2", "conv_id", "0L as depth", "n_convs", "0L as words", "cast(null as long) as p1", "cast(null as long) as p2")
    nodes.union(top).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(x) for p, x in zip(PARENT, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)).write.parquet(f"{folder}/counted")
    nodes = spark.read.parquet(f"{folder}/counted")
    own = nodes.filter("depth > 0").select("conv_id", *NODE, *PARENT, "depth", (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words"))
    shards = paths.select("conv_id", *NODE, *PARENT, "depth", zero.alias("leaf"), zero.alias("saved")).union(own).repartition("conv_id").sortWithinPartitions("conv_id")
    sums = shards.mapInArrow(_shard_sums, _SUMS).groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    # Every first turn has the root for its parent, so only deeper nodes look theirs up.
    top = nodes.filter("depth = 0").first()
    parents = nodes.filter("n_children > 0").select(*[F.col(x).alias(p) for p, x in zip(PARENT, NODE)], F.col("conv_id").alias("parent_conv_id"))
    first = F.when(F.col("depth") == 1, F.lit(top and top["conv_id"])).cast("long")
    nodes = nodes.filter("depth > 1").join(parents, PARENT).unionByName(nodes.filter("depth <= 1").withColumn("parent_conv_id", first))
    found = nodes.join(sums, NODE, "left").join(_ends(paths, every), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.when(F.col("n_children") == 0, F.lit(1)).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", zero).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
