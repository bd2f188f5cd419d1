import corpus_pipeline
from tests.llm.corpus import DOCUMENTS, made_up_text


def test_stages_keep_clean_documents_and_columns(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name == "packing":
            break
        assert docs.columns == columns
        assert 0.85 * left < docs.count() <= left
        left = docs.count()
    assert docs.select("doc_id").distinct().count() == left


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    a, b, c, d = (made_up_text(k) for k in range(4))
    # Id 2 copies id 1 in one row and has a text of its own in the other.
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", None, None, "x", 1) for i, t in rows], DOCUMENTS).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([a, b, c, d])


def test_empty_table_passes_through(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
