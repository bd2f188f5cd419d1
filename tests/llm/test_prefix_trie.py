"""The conversation trie against a plain one built turn by turn, on made-up conversations."""

import hashlib
import random
import re

import numpy as np

from costlens.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int"


def _trie(rows, ids=()):
    """Nodes by definition, from lists of turns."""
    talks = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members, found = {}, []
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)

    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def test_nodes_equal_a_plain_trie(spark):
    rng, rows = random.Random(9), []
    for c in range(150):
        texts = [rng.choice(["hello there", "é   x\ty", "", None]) for _ in range(rng.randrange(1, 7))]
        rows += [(c * 3000 - 9000, k or None, rng.choice(["user", None]) if k > 2 else "user", t, 0) for k, t in enumerate(texts)]
    rows += [(7, k, "user", "long " * (k % 3), 0) for k in range(300)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in (5, 6, 7, 12345)], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids).collect()
    assert sorted(map(tuple, found)) == _trie(rows, (5, 6, 7, 12345))


def test_one_conversation_repeated_many_times(spark):
    turns = spark.range(6000).selectExpr("id as conv_id", "explode(array(0, 1)) as turn", "'user' as role", "'same words' as text")
    found = {r.depth: tuple(r) for r in prefix_trie.conversation_trie(turns).collect()}
    ends = hashlib.sha256(",".join(map(str, range(6000))).encode()).hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert found == {0: (0, 0, None, 6000, 1, 1, 4 * 5999, nothing), 1: (0, 1, 0, 6000, 1, 1, 4 * 5999, nothing), 2: (0, 2, 0, 6000, 0, 1, 2 * 5999, ends)}


def test_empty_tables_and_turnless_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.conversation_trie(none).isEmpty()
    alone = prefix_trie.conversation_trie(none, spark.range(2).toDF("conv_id")).collect()
    assert [tuple(r)[:7] for r in alone] == [(0, 0, None, 2, 0, 1, 0)] and alone[0].ends_sha256 == hashlib.sha256(b"0,1").hexdigest()


def test_every_digest_has_its_own_slot_and_strangers_have_none():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000)) and (table.slots(keys[4000:]) == -1).all()
    assert len(prefix_trie.SlotTable(keys[:0]).slots(keys[:3])) == 3
