import hashlib
import re

import pytest

from costlens.llm import decontamination
from costlens.llm.decontamination import count_words, is_leaked, with_leaks, without_leaks
from tests.llm.corpus import ODD_TEXTS, documents, made_up_text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for k in range(max(1, len(item) - 9) if item else 0):
            window = item[k : k + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name if name is None else str(name))
    return len(own), len(hit), names


def test_leaks_equal_brute_force(spark):
    long, other = made_up_text(1, 40), made_up_text(2, 25)
    items = [(1, long), (1, long), (2, other.upper()), (3, "Four words, no more!"), (4, "solo"), (5, None), (6, " "), (None, long), (None, "nobody named this item")]
    inside = " ".join(long.split()[7:19])
    texts = [
        *(t for t in ODD_TEXTS if t is None or len(t) < 1000),
        long,
        f"{made_up_text(5)} {inside} {made_up_text(6)} SOLO {other}",
        f"{inside} {inside}",
        " ".join(long.split()[:9]),
        "no more four words no more",
        made_up_text(9),
        "It seems nobody named this item, or did they?",
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = with_leaks(documents(spark, texts), benchmark, into="found").select("doc_id", count_words("text").alias("n_words"), "found", is_leaked("found").alias("leaked"))
    for row in found.collect():
        n_words, n_hit, names = expected(texts[row.doc_id], items)
        hit = {at for s in (row.found.spans if row.found else []) for at in range(s.start, s.start + s.length)}
        assert (row.n_words, len(hit), set(row.found["items"] if row.found else [])) == (n_words, n_hit, names)
        assert row.leaked == bool(n_hit)


@pytest.mark.parametrize("filter_bits", [26, 6])
def test_report_equals_brute_force_also_with_a_full_filter(spark, scratch, monkeypatch, filter_bits):
    """A filter of 64 bits lets nearly every shingle through, as a very large benchmark would; the joins alone must find the hits."""
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    items = [(k, made_up_text(k, 24)) for k in range(12)] + [(None, made_up_text(50, 14))]
    texts = [None, "", made_up_text(3, 24), made_up_text(50, 12), f"{made_up_text(4, 11)} {made_up_text(5, 22)} {made_up_text(11, 24)}", made_up_text(99)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for row in decontamination.document_leaks(spark, scratch).collect():
        n_words, n_hit, names = expected(texts[row.doc_id], items)
        names = sorted(names - {None})
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(row) == (row.doc_id, n_words, n_hit, len(names), digest, n_hit > 0)


def test_shuffled_joins_give_the_same(spark, scratch):
    """Without broadcasts, as for leaks and windows too large for them; null and repeated texts keep their rows."""
    copied = made_up_text(7, 30)
    texts = [None, None, "", *[copied] * 5, f"{made_up_text(8)} {copied}", made_up_text(9)]
    benchmark = spark.createDataFrame([(1, copied), (2, copied)], "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = with_leaks(documents(spark, texts), benchmark).collect()
        kept = without_leaks(documents(spark, texts), benchmark).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r.doc_id: r.leaks and r.leaks["items"] for r in rows} == {k: ["1", "2"] if copied in (t or "") else None for k, t in enumerate(texts)}
    assert len(rows) == len(texts)
    assert sorted(r.doc_id for r in kept) == [k for k, t in enumerate(texts) if copied not in (t or "")]


def test_no_benchmark_and_no_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert with_leaks(documents(spark, ["some text"]), nothing, into="found").where(is_leaked("found")).count() == 0
    some = spark.createDataFrame([(1, made_up_text(1))], "item_id long, text string")
    assert with_leaks(documents(spark, []), some, into="found").count() == 0
