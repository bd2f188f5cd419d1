import io

import zstandard

from costlens.llm.archives import read_bundles, read_record, record_table, write_bundles

PAGES = [(1, "http://a.example/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.example/ 3", None), (4, "", ""), (5, "x", "\r\n\r\nWARC/1.1\r\n" * 50_000), (None, "x", "unnamed")]


def test_pages_come_back(spark, scratch):
    write_bundles(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), scratch)
    rows = {r.page_id: r for r in read_bundles(spark, scratch).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, None}
    for page_id, _, html in PAGES:
        row = rows[page_id]
        source = rows[row.refers_to] if row.record_type == "revisit" else row
        assert bytes(source.payload).decode() == (html or "")
        assert (row.payload_bytes, row.payload_digest) == (source.payload_bytes, source.payload_digest)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {2: 1, 4: 3}
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of no bytes


def test_bundles_are_plain_zstandard_and_seekable(spark, scratch):
    write_bundles(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), scratch)
    content = bytes(spark.read.format("binaryFile").load(f"{scratch}/bundles").first().content)
    text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response") and len(record_table(content)) == 6
    assert read_record(content, 5)[-1].decode() == PAGES[4][2]


def test_pages_with_repeated_or_missing_ids_keep_their_own_content(spark, scratch):
    pages = [(1, "a"), (2, "b"), (3, "a"), (3, "own"), (4, "a"), (4, "b"), (None, "b"), (None, "c"), (None, "c"), (5, "d"), (None, "d")]
    write_bundles(spark.createDataFrame([(i, None, t) for i, t in pages], "page_id long, url string, html string").repartition(2), scratch)
    rows = read_bundles(spark, scratch).collect()
    stored = {(r.page_id, r.payload_digest): bytes(r.payload).decode() for r in rows if r.record_type == "response"}
    back = [(r.page_id, stored[r.refers_to if r.record_type == "revisit" else r.page_id, r.payload_digest]) for r in rows]
    assert sorted(back, key=str) == sorted(pages, key=str)
    assert sorted(r.refers_to for r in rows if r.record_type == "revisit") == [1, 1, 2, 2, 5]


def test_no_pages(spark, scratch):
    write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_bundles(spark, scratch).count() == 0
