"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark tasks count the n-grams of a bounded training sample; the smoothed
log-probability matrix (buckets by languages, a fixed size) is broadcast, and whole
texts are scored in Arrow batches.

Defined results for odd input: a null text, or one without a letter, is ``und`` with score
0; so is every text if there was nothing to learn from. Rows without a language teach
nothing. Digits, punctuation and case carry no weight. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import textbytes
from costlens.llm.folds import held_out

BUCKET_BITS = 15
LONGEST_NGRAM = 4
UNKNOWN = "und"
#: A text's evidence counts as that of so many independent n-grams at most, since naive Bayes
#: is sure of itself too soon; this changes the score, never the language.
EVIDENCE = 64


class LanguageModel(NamedTuple):
    """``weights[l, b]``: log-probability of bucket b in language l; the last bucket is void."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a blank if it is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Where each text starts, which texts have a letter, and the bucket at each place per length."""
    texts = textbytes.flat(column)
    raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
    parts = [" " + raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    codes = _letters()[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
    lettered = np.add.reduceat(codes != 32, starts, dtype=np.int64) > 0
    grams, found = codes, []
    for n in range(1, LONGEST_NGRAM + 1):
        if n > 1:
            grams = grams.copy()
            grams[: -(n - 1)] = grams[: -(n - 1)] * np.uint32(0x01000193) + codes[n - 1 :]
        spread = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        buckets = (spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
        for k in range(1, n):  # an n-gram must not run into the next text
            buckets[np.maximum(ends - k, starts)] = 1 << BUCKET_BITS
        found.append(buckets)
    return starts, lettered, found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for piece in textbytes.slices(batch.column(0)):
            pass_on = batch.column(1).slice(piece.offset - batch.column(0).offset, len(piece))
            languages = np.array(pass_on.to_pylist(), object)
            starts, _, found = _ngrams(piece)
            size = np.diff(np.append(starts, len(found[0])))
            for language in set(languages.tolist()):
                own = np.repeat(languages == language, size)
                total = counts.setdefault(language, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                for buckets in found:
                    total += np.bincount(buckets[own], minlength=len(total))
                texts[language] = texts.get(language, 0) + int((languages == language).sum())
    yield pa.RecordBatch.from_pydict(
        {"lang": list(counts), "texts": [texts[x] for x in counts], "counts": [x.astype("<i8").tobytes() for x in counts.values()]},
        schema=pa.schema([("lang", pa.string()), ("texts", pa.int64()), ("counts", pa.binary())]),
    )


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 20_000) -> LanguageModel:
    """Learn from a random sample of about ``max_texts`` texts with a language, or from all if fewer."""
    rows = labelled.where(F.col(lang).isNotNull())
    share = min(1.0, max_texts / max(1, rows.count()))
    sample = rows.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    if share < 1:
        sample = sample.sample(share, seed=11)
    learned = sample.repartition(4).mapInArrow(_count, "lang string, texts long, counts binary").collect()
    languages = sorted({r.lang for r in learned})
    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    texts = np.ones(len(languages))
    for r in learned:
        counts[languages.index(r.lang)] += np.frombuffer(r.counts, "<i8")
        texts[languages.index(r.lang)] += r.texts
    counts = counts + 0.5
    weights = np.log(counts / counts[:, :-1].sum(1, keepdims=True)) if languages else counts
    weights[:, -1] = 0
    return LanguageModel(languages, np.log(texts / texts.sum()), weights.astype(np.float32))


def score_texts(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a slice the index of its language (-1: unknown) and the score."""
    if not len(column) or not model.languages:
        return np.full(len(column), -1), np.zeros(len(column))
    starts, lettered, found = _ngrams(column)
    size = len(found) * np.diff(np.append(starts, len(found[0])))
    totals = np.stack([sum(np.add.reduceat(w[b], starts, dtype=np.float64) for b in found) for w in model.weights], 1)
    best = (totals + model.priors).argmax(1)
    evidence = totals * (np.minimum(size, EVIDENCE) / size)[:, None] + model.priors
    evidence -= evidence.max(1, keepdims=True)
    odds = np.exp(evidence)
    score = odds[np.arange(len(best)), best] / odds.sum(1)
    return np.where(lettered, best, -1), np.where(lettered, score, 0.0)


def language_scorer(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to ``struct<lang: string, score: double>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            scored = [score_texts(shared.value, piece) for piece in textbytes.slices(batch)]
            best = np.concatenate([np.empty(0, np.int64), *(b for b, _ in scored)]) % len(names)
            score = np.concatenate([np.empty(0), *(s for _, s in scored)])
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    return lambda column: identify(column)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from the documents outside the held-out third."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_language_model(documents.where(~held_out("doc_id")))
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"), language_scorer(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
