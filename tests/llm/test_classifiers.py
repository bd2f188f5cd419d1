"""Language and toxicity models, measured on documents that they did not learn from."""

from pyspark.sql import functions as F

from costlens.llm.language import UNKNOWN, document_languages, fit_language_model, language_scorer
from costlens.llm.toxicity import document_toxicity, fit_toxicity_model, labelled_sample, toxicity_scorer
from tests.llm.corpus import ODD_TEXTS, documents


def test_language_accuracy_on_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(known, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_language_or_none(spark):
    model = fit_language_model(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None)], "text string, lang string"))
    texts = [*ODD_TEXTS, "the dog", "die katze", "123 !?"]
    rows = documents(spark, texts).select("doc_id", language_scorer(spark, model)(F.col("text")).alias("found")).collect()
    for r in rows:
        lettered = any(c.isalpha() for c in texts[r.doc_id] or "")
        assert (r.found.lang == UNKNOWN) == (not lettered)
        assert 0 <= r.found.score <= 1
    assert {texts[r.doc_id]: r.found.lang for r in rows}["die katze"] == "de"


def test_nothing_to_learn_from(spark):
    model = fit_language_model(documents(spark, []))
    found = documents(spark, ["some text"]).select(language_scorer(spark, model)(F.col("text"))["lang"]).first()[0]
    assert found == UNKNOWN
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, toxic int")
    assert fit_toxicity_model(labelled_sample(documents(spark, ["a"]), labels, 10), model) is None
    assert documents(spark, [None]).select(toxicity_scorer(spark, None)(F.col("text"))).first()[0] == 0


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == k] for k in (1, 0))
    assert sum(r.predicted for r in clean) <= 0.03 * len(clean)
    assert sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    pairs = [(t.score > c.score) + (t.score == c.score) / 2 for t in toxic for c in clean]
    assert sum(pairs) > 0.85 * len(pairs)
