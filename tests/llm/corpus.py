"""Made-up documents for the tests, with the odd rows that every operator must survive."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, leaks string, shard int"
ODD_TEXTS = [None, "", " \n\t ", "one", "İ é \x00 \u2028 汉字", "word " * 30_000, "!!! ### <|endoftext|> \\l", "a\n\na\n\na"]


def made_up_text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    text = [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnr") + rng.choice("aeiouy") for _ in range(words)]
    return " ".join(w + ("." if k % 12 == 11 else "") for k, w in enumerate(text))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents with ids from ``first`` on, in two partitions; two columns have names that operators use."""
    rows = [(first + k, t, "en", None, None, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(2)
