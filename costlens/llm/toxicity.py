"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

A word's embedding is the sum of hashed embeddings of the word and of its first letters, so
that inflected forms share what was learned. Filters of one, two and three words slide over
the whole text, each filter keeps its strongest response, and a linear layer turns these
into a logit. Thresholds are calibrated on texts kept out of training, one for each language as
recognised from the text itself; scores are shifted so that a text counts as toxic from
``TOXIC_FROM`` in every language.

Training uses a bounded random sample of the labelled texts; scoring covers every whole text.

Defined results for odd input: null and empty texts get the score of a text without any
known word. Rows without label or id teach nothing. Without any toxic example, or
without any other, every score is 0. Equal texts get equal scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import textbytes
from costlens.llm.folds import held_out
from costlens.llm.language import LanguageModel, fit_language_model, score_texts
from costlens.plans.workspace import new_run_dir

TOXIC_FROM = 0.7
BUCKET_BITS = 16
STEM_BYTES = (4, 6)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: A bucket needs so many training texts to have an embedding.
LEAST_TEXTS = 3
_SHIFT = float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)))


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: np.ndarray
    languages: LanguageModel


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word (itself and its stems) and the word range of each text."""
    texts = textbytes.flat(column)
    words = textbytes.find_words(texts, textbytes.ALPHANUMERIC)
    ends = [words.ends, *(np.minimum(words.starts + k, words.ends) for k in STEM_BYTES)]
    hashes = textbytes.span_hashes(texts, words.starts, *ends)
    found = np.empty((len(words.starts), len(ends)), np.int32)
    for k, h in enumerate(hashes):
        found[:, k] = textbytes.mix(h + np.uint64(k)) >> np.uint64(64 - BUCKET_BITS)
    return found, words.bounds


def _windows(inputs: np.ndarray, filters: np.ndarray, bias: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Responses at each word, 0 or more; 0 where a window would run into the next text."""
    width = len(filters)
    out = np.zeros((len(inputs), filters.shape[2]), np.float32)
    if len(inputs) >= width:
        last = len(inputs) - width + 1
        out[:last] = bias
        for k in range(width):
            out[:last] += inputs[k : last + k] @ filters[k]
    np.maximum(out, 0, out=out)
    for k in range(1, width):
        out[np.maximum(ends - k, 0)] = 0
    return out


def _logits(model: ToxicityModel, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    pooled = np.zeros((len(bounds) - 1, len(WIDTHS) * FILTERS), np.float32)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        inputs = model.embeddings[buckets].sum(1)
        for j, f in enumerate(model.filters):
            part = slice(j * FILTERS, (j + 1) * FILTERS)
            responses = _windows(inputs, f, model.biases[part], bounds[some + 1])
            pooled[some, part] = np.maximum.reduceat(responses, bounds[some], axis=0)
    return pooled @ model.output + model.intercept


def _start(buckets: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, languages: LanguageModel) -> tuple[ToxicityModel, np.ndarray]:
    """Initial weights: the first dimension holds how much more often a bucket is in toxic texts."""
    size = 1 << BUCKET_BITS
    owner = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    counts = np.zeros((2, size))
    for k in range(buckets.shape[1]):
        seen = np.unique(owner * size + buckets[:, k])
        np.add.at(counts, (toxic[seen // size].astype(int), seen % size), 1)
    share = toxic.mean()
    known = counts.sum(0) >= LEAST_TEXTS
    odds = np.log((counts[1] + 2 * share) / (counts[0] + 2 * (1 - share)) * (1 - share) / share)
    rng = np.random.default_rng(5)
    embeddings = rng.normal(0, 0.05, (size, SIZE)).astype(np.float32)
    embeddings[:, 0] = odds
    embeddings[~known] = 0
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 0.5 / len(f)
    output = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
    thresholds = np.zeros(len(languages.languages) + 1)
    model = ToxicityModel(embeddings, filters, np.zeros(len(output), np.float32), output, float(np.log(share / (1 - share))), thresholds, languages)
    return model, known


def _train(model: ToxicityModel, known: np.ndarray, buckets: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rounds: int, rate: float = 0.05) -> ToxicityModel:
    """Adagrad on the logistic loss; through the pooling only the strongest window learns."""
    rng = np.random.default_rng(6)
    weights = [model.embeddings, *model.filters, model.biases, model.output]
    squares = [np.full_like(w, 0.1) for w in weights]
    intercept = model.intercept
    texts = np.flatnonzero(np.diff(bounds))

    def learn(place: int, gradient: np.ndarray, at=slice(None)) -> None:
        squares[place][at] += gradient**2
        weights[place][at] -= rate * gradient / np.sqrt(squares[place][at])

    for _ in range(rounds):
        rng.shuffle(texts)
        for first in range(0, len(texts), 64):
            batch = texts[first : first + 64]
            spans = [buckets[bounds[t] : bounds[t + 1]] for t in batch]
            rows, sizes = np.concatenate(spans), np.array([len(s) for s in spans])
            ends = np.cumsum(sizes)
            starts = ends - sizes
            inputs = weights[0][rows].sum(1)
            pooled, places = [], []
            for j in range(len(WIDTHS)):
                out = _windows(inputs, weights[1 + j], weights[-2][j * FILTERS : (j + 1) * FILTERS], ends)
                at = np.stack([a + out[a:b].argmax(0) for a, b in zip(starts, ends, strict=True)])
                places.append(at)
                pooled.append(np.take_along_axis(out, at, 0))
            features = np.concatenate(pooled, 1)
            error = (1 / (1 + np.exp(-(features @ weights[-1] + intercept))) - toxic[batch]).astype(np.float32) / len(batch)
            back = error[:, None] * weights[-1] * (features > 0)
            learn(len(weights) - 1, features.T @ error)
            intercept -= rate * float(error.sum())
            learn(len(weights) - 2, back.sum(0))
            touched, change = [], []
            for j, width in enumerate(WIDTHS):
                part = back[:, j * FILTERS : (j + 1) * FILTERS]
                gradient = np.empty_like(weights[1 + j])
                for k in range(width):
                    at = np.minimum(places[j] + k, len(rows) - 1)
                    gradient[k] = np.einsum("nfs,nf->sf", inputs[at], part)
                    touched.append(rows[at].reshape(-1, rows.shape[1]))
                    change.append(np.einsum("nf,sf->nfs", part, weights[1 + j][k]).reshape(-1, SIZE))
                learn(1 + j, gradient)
            touched, change = np.concatenate(touched), np.concatenate(change)
            own, inverse = np.unique(touched, return_inverse=True)
            total = np.zeros((len(own), SIZE), np.float32)
            np.add.at(total, inverse.reshape(touched.shape), change[:, None, :])
            learn(0, total * known[own][:, None], own)
    return model._replace(intercept=intercept)


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best F1, in the middle of the gap it falls into."""
    order = np.argsort(-logits, kind="stable")
    ranked, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + toxic.sum())
    best = int(f1.argmax())
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


def _calibrated(model: ToxicityModel, logits: np.ndarray, languages: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """A language with few toxic examples stays close to the common threshold."""
    common = _best_cut(logits, toxic) if 0 < toxic.sum() else 0.0
    thresholds = np.full(len(model.thresholds), common)
    for k in range(len(thresholds) - 1):
        own = languages == k
        if n := int(toxic[own].sum()):
            thresholds[k] = (n * _best_cut(logits[own], toxic[own]) + 20 * common) / (n + 20)
    return model._replace(thresholds=thresholds)


def _fitted(text: pa.Array, toxic: np.ndarray, languages: LanguageModel, rounds: int) -> ToxicityModel | None:
    order = np.argsort(np.random.default_rng(7).random(len(toxic)))
    text, toxic = text.take(pa.array(order)), toxic[order]
    calibration = len(toxic) // 5
    if not 0 < toxic[calibration:].sum() < len(toxic) - calibration:
        return None
    buckets, bounds = _buckets(text.slice(calibration))
    model, known = _start(buckets, bounds, toxic[calibration:], languages)
    model = _train(model, known, buckets, bounds, toxic[calibration:], rounds)
    held = text.slice(0, calibration)
    language = np.concatenate([np.empty(0, np.int64), *(score_texts(languages, p)[0] for p in textbytes.slices(held))])
    return _calibrated(model, _logits(model, *_buckets(held)), language, toxic[:calibration])


def fit_toxicity_model(sample: DataFrame, languages: LanguageModel, rounds: int = 6) -> ToxicityModel | None:
    """Train on ``sample`` (columns text and toxic, bounded by the caller); None if one class is absent.

    One task trains and returns only the weights, so no text reaches the driver. The texts come in a fixed order, and
    a repeated task learns the same weights.
    """
    schema = pa.schema([("text", pa.string()), ("toxic", pa.float64())])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
        if len(rows):
            model = _fitted(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), languages, rounds)
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    rows = sample.where(F.col("toxic").isNotNull()).select("text", F.col("toxic").cast("boolean").cast("double").alias("toxic"))
    learned = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic").mapInArrow(train, "model binary").collect()
    return pickle.loads(learned[0]["model"]) if learned else None


def toxicity_scorer(spark: SparkSession, model: ToxicityModel | None) -> Callable[[Column], Column]:
    """A function from a text column to a score from 0 to 1."""
    if model is None:
        return lambda column: F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [np.empty(0)]
            for piece in textbytes.slices(batch):
                logits = _logits(shared.value, *_buckets(piece))
                language, _ = score_texts(shared.value.languages, piece)
                out.append(1 / (1 + np.exp(np.clip(shared.value.thresholds[language] - logits - _SHIFT, -500, 500))))
            yield pa.array(np.concatenate(out).astype(float))

    return lambda column: score(column)


def labelled_sample(documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int = 200_000, total_bytes: int = 1 << 25) -> DataFrame:
    """Text and toxic flag of about ``max_texts`` random labelled documents of up to ``max_bytes``.

    If they hold more than ``total_bytes``, fewer are taken. The bounds keep the training set small enough for one task.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, max_texts / max(1, labels.count()))
    chosen = labels.sample(share, seed=12) if share < 1 else labels
    short = documents.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    folder = new_run_dir(documents.sparkSession, "toxicity-sample")
    short.join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(folder)
    sample = documents.sparkSession.read.parquet(folder)
    held = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return sample.sample(total_bytes / held, seed=13) if held > total_bytes else sample


def fit_from_tables(spark: SparkSession, tables: str, max_texts: int = 8_000) -> ToxicityModel | None:
    """Learn from the stored labels, outside the held-out third."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").where(~held_out("doc_id"))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id"))
    languages = fit_language_model(documents)
    return fit_toxicity_model(labelled_sample(documents, labels, max_texts), languages)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels outside the held-out third."""
    score = toxicity_scorer(spark, fit_from_tables(spark, tables))
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
