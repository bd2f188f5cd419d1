import numpy as np
import pyarrow as pa

from costlens.llm.packing import END_OF_DOCUMENT, WordTokenizer, cut_windows, pack_documents, tokenizer_file
from tests.llm.corpus import ODD_TEXTS, documents, made_up_text

TEXTS = [*ODD_TEXTS, *(made_up_text(k, 20 + 37 * k) for k in range(60)), "don't x_y a\x1cb e\u0301te\u0301 ΑΣ, İı ß! <|endoftext|>foo."]


def whole_ids(texts):
    tokenizer = WordTokenizer(tokenizer_file()).tokenizer
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, END_OF_DOCUMENT] for t in texts]


def test_tokens_equal_those_of_whole_texts():
    ids, sizes = WordTokenizer(tokenizer_file()).encode(pa.array(TEXTS))
    expected = whole_ids(TEXTS)
    assert ids.tolist() == [i for own in expected for i in own]
    assert sizes.tolist() == [len(own) for own in expected]


def test_every_token_is_packed_once(spark):
    expected = whole_ids(TEXTS)
    for length in (2048, 256):
        rows = pack_documents(documents(spark, TEXTS), tokenizer_file(), length=length).collect()
        packed = {k: [] for k in range(len(TEXTS))}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            assert r.start == len(packed[r.doc_id]) and r.length == len(r.ids) // 4 > 0
            assert r.doc_tokens == len(expected[r.doc_id])
            packed[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert list(packed.values()) == expected
        fill = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == fill.get(r.sequence_id, 0)
            fill[r.sequence_id] = r.offset + r.length
        assert max(fill.values()) <= length
        padding = sum(length - n for n in fill.values() if n & (n - 1))
        assert padding < 0.05 * sum(fill.values())


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(1)
    for _ in range(200):
        places = np.append(0, np.cumsum(rng.integers(1, 9, rng.integers(1, 12))))
        penalties = rng.integers(0, 6, len(places))

        def cost(cuts, places=places, penalties=penalties):
            inner = [0, *cuts[:-1]]
            price = dict(zip(places.tolist(), penalties.tolist(), strict=True))
            return sum(20 - (b - a) + price[b] for a, b in zip(inner, inner[1:], strict=False))

        best = {0: 0}
        for b in places[1:].tolist():
            price = penalties[places.tolist().index(b)]
            best[b] = min(best[a] + 20 - (b - a) + price for a in best if b - a <= 20)
        last = min(best[a] for a in best if a < places[-1] and places[-1] - a <= 20)
        assert cost(cut_windows(places, penalties, 20)) == last


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).collect() == []
