"""From raw documents to packed training sequences, in five stages.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds the tables documents, labels and benchmark. Each stage takes the documents that the
stage before it kept; all but the last return them with their columns unchanged. Between
stages the documents are written to the shared checkpoint folder, so a lost executor costs one
stage at most.

- language: documents in no language (no text, or no letter in it) go.
- toxicity: documents that the classifier takes for toxic go.
- near_duplicates: of documents that share 80 % of their runs of five words, one stays. Only the
  texts count: rows may repeat an id or have none.
- decontamination: documents that hold a passage of a benchmark item go.
- packing: what is left becomes sequences of 2048 tokens.

An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.common import unused_name
from costlens.llm.decontamination import without_leaks
from costlens.llm.language import UNKNOWN, fit_language_model, language_scorer
from costlens.llm.near_duplicates import near_duplicates
from costlens.llm.packing import pack_documents, tokenizer_file
from costlens.llm.toxicity import TOXIC_FROM, fit_from_tables, toxicity_scorer
from costlens.plans.workspace import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_language_model(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return docs.where(language_scorer(spark, model)(F.col("text"))["lang"] != UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.where(toxicity_scorer(spark, fit_from_tables(spark, sf_dir))(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each component stays.

    Where ids are missing or repeated, they can't tell the rows apart. The rows are then written once with
    a number of their own, since a number drawn anew for each pass could differ.
    """
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        folder, key = new_run_dir(spark, "numbered"), unused_name("row", docs.columns)
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
        rows = spark.read.parquet(folder)
    dropped = near_duplicates(rows, key).where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the packed pieces, one row each."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
