"""Benchmark decontamination: find passages of benchmark items inside whole documents.

Each item is cut into windows of consecutive words, and windows are joined with the documents by their words:

1. The shingles (runs of three words) of all windows are counted in the documents. A window can
   only occur in a text that holds all of its shingles, so it is enough to look for one: its rarest, the
   window's anchor. Windows with a shingle that no document holds are dropped.
2. The documents' occurrences of anchors are joined with the windows. The anchor's place in the window says
   where the window would start; starts outside the document are dropped, and the rest is
   confirmed word by word.

Benchmark and documents stay in Spark tables. Only a bit map of fixed size is sent to all tasks; it
keeps shingles that the other side can't hold out of the shuffle. Copies of a text are looked up once, by its digest.

Defined results for odd input: null texts and texts without words have no windows and no hits.
An item shorter than a window is one window. Items without an id are found like all others and reported as one item
without a name. Rows that repeat an item's id count as one item. Repeated documents get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from costlens.functions.common import unused_name
from costlens.llm import textbytes
from costlens.plans.workspace import new_run_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: The bit map has this power of two of bits, 8 MB, whatever the benchmark's size.
FILTER_BITS = 26
_BATCH_ROWS = 10_000


class ShingleFilter(NamedTuple):
    """A bit for each hash prefix that occurs, in 64-bit words, and the shingles' widths in words."""

    bits: np.ndarray
    widths: list[int]

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(65 - (64 * len(self.bits)).bit_length())
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = textbytes.flat(column)
    words = textbytes.find_words(texts, textbytes.ALPHANUMERIC)
    return textbytes.word_hashes(texts, words), words.bounds


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window: the hashes of its ``words``, eight bytes each, and the ``items`` that hold it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = _hashed_words(batch.column(1))
            sizes = np.diff(bounds)
            counts = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
            item = np.repeat(np.arange(len(sizes)), counts)
            start = bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
            end = start + np.minimum(window, sizes[item])
            for k in range(0, len(item), _BATCH_ROWS):
                some = slice(k, k + _BATCH_ROWS)
                words = [hashes[a:b].tobytes() for a, b in zip(start[some], end[some], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(item[some])), pa.array(words, pa.binary())], ["item", "words"])

    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    windows = items.mapInArrow(cut, "item string, words binary")
    return windows.groupBy("words").agg(F.collect_set(F.struct("item")).alias("items"))


def _place_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of every window, with its width and its place in the window."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).to_numpy() // 8
        for size in np.unique(sizes).tolist():
            own = batch.column(0).filter(pa.array(sizes == size))
            width = min(SHINGLE_WORDS, size)
            runs = textbytes.shingle_hashes(np.frombuffer(b"".join(own.to_pylist()), np.uint64), width)
            places = size - width + 1
            runs = np.append(runs, np.zeros(width - 1, np.uint64)).reshape(-1, size)[:, :places]
            columns = [
                own.take(pa.array(np.repeat(np.arange(len(own)), places))),
                pa.array(np.tile(np.arange(places, dtype=np.int32), len(own))),
                pa.array(np.full(runs.size, width, np.int32)),
                pa.array(runs.ravel().view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["words", "offset", "width", "shingle"])


def shingle_filter(shingles: DataFrame) -> ShingleFilter:
    """The bit map of the columns ``shingle`` and ``width``; at most one row for each of its words reaches the driver."""
    place = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    marked = shingles.select(F.shiftright(place, 6).alias("at"), place.bitwiseAND(63).cast("int").alias("bit"), "width")
    rows = marked.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.expr("bit_or(shiftleft(1, width))").alias("widths")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    seen = int(np.bitwise_or.reduce(rows["widths"].to_numpy())) if len(rows) else 0
    return ShingleFilter(bits.view(np.uint64), [w for w in range(1, SHINGLE_WORDS + 1) if seen >> w & 1])


def _found(wanted: ShingleFilter, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, place and hash of the shingles that ``wanted`` may hold, for each width."""
    for width in wanted.widths:
        runs = textbytes.shingle_hashes(hashes, width)
        place = np.flatnonzero(wanted.may_hold(runs))
        text = np.searchsorted(bounds, place, "right") - 1
        inside = place + width <= bounds[text + 1]
        yield text[inside], place[inside], runs[place[inside]].view(np.int64)


def document_frequency(documents: DataFrame, text: str, wanted: ShingleFilter) -> DataFrame:
    """The number of documents that hold each ``shingle`` of ``wanted``."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in textbytes.slices(batch.column(0)):
                for text, _, shingle in _found(shared.value, *_hashed_words(piece)):
                    order = np.lexsort((text, shingle))
                    text, shingle = text[order], shingle[order]
                    first = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[: len(text)]
                    values, counts = np.unique(shingle[first], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["shingle", "n"])

    counted = documents.select(text).mapInArrow(count, "shingle long, n long")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n"))


def anchored(windows: DataFrame, frequency: DataFrame) -> DataFrame:
    """The windows that may occur, each with its rarest shingle and that shingle's place in it."""
    shingles = windows.select("words").mapInArrow(_place_shingles, "words binary, offset int, width int, shingle long")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "width", "shingle")).alias("rarest")
    anchors = shingles.join(frequency, "shingle", "left").groupBy("words").agg(rarest).where("rarest.n > 0")
    return anchors.join(windows, "words").select("words", "items", "rarest.offset", "rarest.width", "rarest.shingle")


def _anchor_finder(shared, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = np.zeros(window - 1, np.uint64)
        for batch in batches:
            before = 0
            for piece in textbytes.slices(batch.column(1)):
                hashes, bounds = _hashed_words(piece)
                around = np.lib.stride_tricks.sliding_window_view(np.concatenate([margin, hashes, margin, [np.uint64(0)]]), 2 * window - 1)
                for text, place, shingle in _found(shared.value, hashes, bounds):
                    for k in range(0, len(text), _BATCH_ROWS):
                        own, at = text[k : k + _BATCH_ROWS], place[k : k + _BATCH_ROWS]
                        columns = [
                            batch.column(0).take(pa.array(before + own)),
                            pa.array(shingle[k : k + _BATCH_ROWS]),
                            pa.array(at - bounds[own]),
                            pa.array(bounds[own + 1] - bounds[own]),
                            pa.array([row.tobytes() for row in around[at]], pa.binary()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["digest", "shingle", "at", "n_words", "around"])
                before += len(piece)

    return find


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def leaked_texts(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row for each distinct text with a hit: its SHA-256 ``digest``, ``spans`` and ``items``.

    Spans are the places of all windows found, in words, and may overlap. The result is stored in the shared checkpoint folder, so
    that Spark knows its size when it plans a join with it.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "decontamination")
    benchmark_windows(benchmark, window=window).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    shingles = windows.select("words").mapInArrow(_place_shingles, "words binary, offset int, width int, shingle long")
    anchored(windows, document_frequency(documents, text, shingle_filter(shingles))).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    finder = _anchor_finder(spark.sparkContext.broadcast(shingle_filter(anchors)), window)
    places = documents.select(_digest(text).alias("digest"), text).mapInArrow(finder, "digest binary, shingle long, at long, n_words long, around binary")
    start, length = F.expr("at - offset"), F.expr("length(words) div 8")
    same = F.expr(f"substring(around, 8 * ({window - 1} - offset) + 1, length(words)) = words")
    hits = places.join(anchors, "shingle").where((start >= 0) & (start + length <= F.col("n_words")) & same)
    span = F.struct(start.alias("start"), length.alias("length"))
    leaks = hits.groupBy("digest").agg(F.array_sort(F.collect_set(span)).alias("spans"), F.collect_set("items").alias("items"))
    named = F.array_sort(F.array_distinct(F.flatten("items")))["item"]
    leaks.select("digest", "spans", named.alias("items")).write.parquet(f"{folder}/leaks")
    return spark.read.parquet(f"{folder}/leaks")


@F.arrow_udf(LongType())
def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sizes = [np.diff(_hashed_words(piece)[1]) for piece in textbytes.slices(batch)]
        yield pa.array(np.concatenate([np.empty(0, np.int64), *sizes]))


def with_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks") -> DataFrame:
    """``documents`` and a struct ``into`` with the text's leaked ``spans`` of words and the ``items`` they come from.

    A column that has this name already is replaced.
    """
    key = unused_name("digest", [*documents.columns, into])
    found = leaked_texts(documents, benchmark, text)
    found = found.select(F.col("digest").alias(key), F.struct("spans", "items").alias(into))
    return documents.withColumn(key, _digest(text)).drop(into).join(found, key, "left").drop(key)


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text has no hit; only the digests of the others are sent to the tasks."""
    key = unused_name("digest", documents.columns)
    leaked = leaked_texts(documents, benchmark, text).select(F.col("digest").alias(key))
    return documents.withColumn(key, _digest(text)).join(leaked, key, "left_anti").drop(key)


def is_leaked(leaks: str = "leaks") -> Column:
    return F.col(leaks).isNotNull()


#: Words in at least one span; spans may overlap.
_COVERED = """
aggregate(
  leaks.spans,
  named_struct('n', 0L, 'end', 0L),
  (a, s) -> named_struct(
    'n', a.n + greatest(0L, s.start + s.length - greatest(s.start, a.end)),
    'end', greatest(a.end, s.start + s.length)),
  a -> a.n)
"""


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    counted = documents.select("doc_id", "text", count_words("text").alias("n_words"))
    found = with_leaks(counted, spark.read.parquet(f"{tables}/benchmark.parquet"))
    items = F.coalesce(F.array_compact("leaks.items"), F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "leaks", items.alias("items")).select(
        "doc_id",
        "n_words",
        F.coalesce(F.expr(_COVERED), F.lit(0)).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_leaked().alias("contaminated"),
    )
