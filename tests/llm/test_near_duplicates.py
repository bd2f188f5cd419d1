import random

import pytest

from costlens.llm.near_duplicates import band_rows, near_duplicates
from tests.llm.corpus import ODD_TEXTS, documents, made_up_text


def brute_force(texts, width, percent=80):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {(k, len(s), root[k]) for k, s in enumerate(sets)}


def edited(text, edits, rng):
    words = text.split(" ")
    for place in rng.sample(range(len(words)), edits):
        words[place] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for seed in range(12):
        base = made_up_text(seed)
        texts += [base, base, *(edited(base, rng.randrange(1, 16), rng) for _ in range(10))]
    for width in (2, 5):
        found = {tuple(r) for r in near_duplicates(documents(spark, texts), shingle_words=width).collect()}
        assert found == brute_force(texts, width)


def test_large_group_of_similar_texts(spark):
    """Many texts share bands with each other but link only in part, in more than one block."""
    rng = random.Random(4)
    texts = [edited(made_up_text(1), rng.randrange(4, 9), rng) for _ in range(150)]
    found = {tuple(r) for r in near_duplicates(documents(spark, texts), shingle_words=2).collect()}
    assert found == brute_force(texts, 2)


@pytest.mark.parametrize("percent", [30, 50, 95])
def test_other_overlaps_equal_brute_force(spark, percent):
    """Pairs of their own, so that no missed link is hidden by another."""
    rng = random.Random(6)
    texts = []
    for seed in range(60):
        base = made_up_text(100 + seed)
        texts += [base, edited(base, 1 + seed % 50, rng)]
    found = {tuple(r) for r in near_duplicates(documents(spark, texts), shingle_words=2, percent=percent).collect()}
    assert found == brute_force(texts, 2, percent)


def test_overlaps_too_small_to_find_are_refused():
    assert [band_rows(p) for p in (12, 50, 80)] == [1, 2, 4]
    for percent in (5, 101):
        with pytest.raises(ValueError):
            band_rows(percent)


def test_no_links_at_all(spark):
    texts = [made_up_text(seed) for seed in range(20)]
    texts.append(edited(texts[0], 40, random.Random(5)))  # a candidate, but no link
    assert {r.component_id for r in near_duplicates(documents(spark, texts)).collect()} == set(range(21))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
