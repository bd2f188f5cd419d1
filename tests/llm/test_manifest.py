"""The manifest's roots and proofs against a plain tree built from the definition, on made-up documents."""

import hashlib
import random

import pytest

from costlens.llm import manifest
from tests.llm.corpus import ODD_TEXTS, documents


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][k:k + 8])) for k in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 100, 513])
def test_every_node_lies_where_its_position_says(leaves):
    nodes = [_hash(str(k)) for k in range(leaves)]
    levels = _levels(nodes)
    log = manifest.build(nodes, len(levels) - 1)
    assert sorted(log) == sorted(n for level in levels for n in level)
    assert all(log[manifest.position(k, i, leaves)] == node for k, level in enumerate(levels) for i, node in enumerate(level))
    for leaf, path in zip(nodes, manifest.paths(log, leaves, len(levels) - 1)):
        assert manifest.fold(leaf, path) == levels[-1][0]


def _leaf(row):
    values = [row[c] for c in manifest.FIELDS]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _expected(rows):
    """Leaf, subroot, root and proof of every document, by the definition."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, _leaf(r))):
        trees.setdefault((row.lang is not None, (row.lang or "").encode()), []).append(row)
    langs = sorted(trees)
    levels = {lang: _levels([_leaf(r) for r in trees[lang]]) for lang in langs}
    top = _levels([levels[lang][-1][0] for lang in langs])
    found = []
    for k, lang in enumerate(langs):
        for i, row in enumerate(trees[lang]):
            proof = ""
            for tree, at in ((levels[lang], i), (top, k)):
                for level in tree[:-1]:
                    first = at - at % 8
                    proof += "".join(level[first:at] + level[at + 1:first + 8])
                    at //= 8
            found.append((row.doc_id, levels[lang][0][i], levels[lang][-1][0], top[-1][0], _hash(proof)))
    return found


def test_manifest_equals_the_definition_and_finds_altered_documents(spark):
    rng = random.Random(4)
    docs = documents(spark, ODD_TEXTS + [f"Text {rng.random()}" for _ in range(180)]).drop("lang")
    docs = docs.selectExpr("*", "case when doc_id % 11 = 0 then null when doc_id % 7 = 0 then '' when doc_id % 5 = 0 then 'é' when doc_id > 186 then concat('l', doc_id % 10) else 'en' end as lang")
    altered = docs.selectExpr("doc_id", "source", "lang", "n_chars", "case when doc_id % 9 = 0 then lower(text) else text end as text").filter("doc_id <> 50")
    rows = docs.collect()
    found = manifest.verify(manifest.build_manifest(docs), altered).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(_expected(rows))
    changed = {r.doc_id for r in rows if r.doc_id % 9 == 0 and r.text and r.text != r.text.lower()}
    assert {r.doc_id for r in found if not r.verified} == changed | {50}


def test_a_large_language_has_several_rounds(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "'s' as source", "if(id = 8999, null, 'en') as lang", "3 as n_chars", "cast(id as string) as text")
    made = manifest.build_manifest(docs)
    found = manifest.verify(made, docs.withColumn("n_chars", docs["n_chars"] + (docs["doc_id"] == 4096).cast("int"))).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(_expected(docs.collect()))
    assert [r.doc_id for r in found if not r.verified] == [4096]


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a", "b", None])
    again = docs.union(docs).union(docs.selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars", "leaks", "shard"))
    assert manifest.verify(manifest.build_manifest(again), again).filter("verified").count() == 9
    assert manifest.verify(manifest.build_manifest(docs.limit(0)), docs).isEmpty()
