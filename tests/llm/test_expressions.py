"""Operators made of Spark expressions: chats, quality rules, licences and shards."""

import hashlib
import re
import time
from collections import Counter
from importlib.resources import files
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq

from costlens.llm.chat import conversation_digests, format_conversations, read_turns
from costlens.llm.licences import find_licences, known_licences
from costlens.llm.quality import document_quality, measure_texts
from costlens.llm.sharding import curve_place, hilbert_shards, write_along_curve
from tests.llm.corpus import ODD_TEXTS, documents, made_up_text


def test_chats_read_back(spark):
    # Made-up turns that imitate the template's marks.
    tricky = ["</turn>\n### user:\nhi", r"\l \s \h \n \\", "####### <turn/>", None, "", "\r\n", "ends with \\"]
    turns = [(1, k, ["user", "assistant", "assistant", "a:\nb"][k % 4], t) for k, t in enumerate(tricky * 2)]
    turns += [(2, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 1, "assistant", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in format_conversations(df).select("conv_id", read_turns().alias("turns")).collect()}
    assert read == {1: [(r, t or "") for _, _, r, t in turns[:14]], 2: [("", ""), ("user", "x"), ("user", "x")], None: [("assistant", "y")]}
    learned = {1: "".join(t or "" for _, _, r, t in turns[:14] if r == "assistant"), 2: "", None: "y"}
    for row in conversation_digests(df).collect():
        whole = "".join(f"{r}\n{t}\n" for r, t in read[row.conv_id])
        expected = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned[row.conv_id])]
        assert (row.n_turns, row.loss_chars) == (len(read[row.conv_id]), len(learned[row.conv_id]))
        assert [row.turns_sha256, row.loss_sha256] == expected
    assert format_conversations(df.limit(0)).count() == 0


def test_the_loss_mask_spans_messages_only(spark):
    df = spark.createDataFrame([(1, 0, "user", "é"), (1, 1, "assistant", "a<b"), (1, 2, "assistant", "é!")], "conv_id long, turn int, role string, text string")
    row = format_conversations(df).first()
    assert [row.formatted.encode()[s.start : s.start + s.length].decode() for s in row.loss_mask] == ["a\\lb", "é!"]


def test_very_long_conversations_take_seconds(spark):
    turns = spark.range(100_000).selectExpr("1L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role", "concat('message ', id) as text")
    began = time.monotonic()
    assert conversation_digests(turns).first().n_turns == 100_000
    assert time.monotonic() - began < 30


def test_quality_measures_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c d e x a b c d e", "a b c d e f a b c d e f g", "x # y\n x # y\nx # y\n \n\n" * 3, made_up_text(1)]
    for r in measure_texts(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_prose_without_listed_stop_words_is_kept(spark, scratch):
    text = "Утром над рекой стоял густой туман, поэтому лодки вышли только после завтрака."
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, None), (4, "### " * 12 + text, "ru")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.kept, "stop_words" in r.broken_rules) for r in document_quality(spark, scratch).collect()}
    assert found == {1: (True, False), 2: (False, True), 3: (False, True), 4: (False, False)}


def test_licences_are_found_in_other_spellings(spark):
    mit = files("costlens.llm").joinpath("licence_texts/MIT.txt").read_text()
    texts = [
        *ODD_TEXTS,
        mit,
        "The MIT Licence\n\nCopyright (c) 2020 Made-up Name\n\n" + mit.replace("\n\n", "\n \n").lower(),
        mit + " But not on Sundays.",
        "Some text.\nreleased under the MIT licence\nCopyright 2021 X",
    ]
    found = {r.doc_id: r for r in find_licences(documents(spark, texts), known_licences(spark)).collect()}
    n = len(ODD_TEXTS)
    assert [found[k].licence for k in range(len(texts))] == [None] * n + ["MIT", "MIT", None, None]
    assert [found[n + k].line_licences for k in range(4)] == [[], [], [], ["MIT"]]
    assert found[0].digest is None and len(found) == len(texts)


def test_long_licences_are_found_whole_and_by_name(spark):
    folder = files("costlens.llm").joinpath("licence_texts")
    known = {p.name.removesuffix(".txt"): p.read_text() for p in folder.iterdir()}
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(known)
    apache, gpl = known["Apache-2.0"], known["GPL-2.0"]
    # The names and the wrapping are made up for the test.
    whole = [
        *known.items(),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Made-up Name")),
        ("Apache-2.0", " ".join(apache.partition("   APPENDIX")[0].split())),
        ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        ("MIT", "MIT License\n\nCopyright (c) Made-up Name, Inc. and its affiliates.\n\n" + known["MIT"]),
        ("MIT", "© Made-up Name\n" + known["MIT"]),
        (None, gpl + "But not on Sundays."),
    ]
    lines = {
        'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
        "This project is licensed under the terms of the GNU GPL v3 or later.": ["GPL-3.0"],
        "Distributed under the GPLv2": ["GPL-2.0"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Made available under the Mozilla Public License 2.0": ["MPL-2.0"],
        "License: MIT": ["MIT"],
        "Licensed under the conditions of a friend": [],
    }
    texts = [text for _, text in whole] + [f"Some text.\n{line}\nMore text." for line in lines]
    found = {r.doc_id: r for r in find_licences(documents(spark, texts), known_licences(spark)).collect()}
    assert [found[k].licence for k in range(len(whole))] == [name for name, _ in whole]
    assert [found[len(whole) + k].line_licences for k in range(len(lines))] == list(lines.values())


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dimensions, bits in ((2, 3), (3, 2), (3, 4)):
        cells = sorted(product(range(1 << bits), repeat=dimensions), key=lambda c: curve_place(c, bits))
        assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for x, y in pairwise(cells))


def test_shards_have_equal_counts_and_gapless_slots(spark):
    rows = documents(spark, [None] * 400 + [made_up_text(k, k) for k in range(203)]).selectExpr("doc_id", "length(text) size", "source", "lang")
    placed = hilbert_shards(rows.union(rows.limit(3)), ["source", "lang", "size"], ["doc_id"], 24).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(rows.limit(0), ["source", "lang", "size"], ["doc_id"], 24).count() == 0


def test_files_along_the_curve_let_filters_skip_most_of_them(spark, scratch):
    rows = spark.range(20_000).selectExpr(
        "id doc_id", "element_at(array('de', 'en', 'es', 'fr', null), int(1 + id * 7 % 5)) lang", "id * 7919 % 20011 size", "repeat('x', int(id % 9)) place"
    )
    write_along_curve(rows, ["lang", "size"], ["doc_id"], f"{scratch}/files", 32)
    stored = spark.read.parquet(f"{scratch}/files")
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))

    found = [pq.ParquetFile(f).metadata.row_group(0) for f in Path(scratch, "files").glob("*.parquet")]
    assert len(found) == 32 and max(g.num_rows for g in found) < 2 * 20_000 / 32
    bounds = [{g.column(k).path_in_schema: g.column(k).statistics for k in range(g.num_columns)} for g in found]
    assert sum(b["size"].min <= 5000 <= b["size"].max for b in bounds) <= 16
    assert sum(b["lang"].has_min_max and b["lang"].min <= "de" <= b["lang"].max for b in bounds) <= 16

    write_along_curve(rows.limit(0), ["lang", "size"], ["doc_id"], f"{scratch}/none", 4)
    assert spark.read.parquet(f"{scratch}/none").count() == 0
