"""Packing documents into fixed-length training sequences without reordering them.

The token stream of a partition's documents is cut into windows of at most ``length``
tokens. Dynamic programming chooses the cuts among ends of documents and of sentences: a
window costs its padding, plus a penalty if its cut splits a document. The best earlier cut
within reach of each place comes from a monotone queue, so the work is linear in the number
of sentences. What is left at the end of a partition is cut into windows of a power of two
tokens, which need no padding.

Memory holds one stretch of documents at a time, and no row is shuffled. ``sequence_id`` is the
partition's number and a running number, so a lost task writes the same rows again.

Defined results for odd input: a null or empty text is one end-of-document token. Long
sentences may be cut inside, at a higher price. Equal rows are packed each for itself.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from costlens.llm import textbytes

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
#: Cost, in tokens of padding, of a cut that splits a document between or inside sentences.
SPLIT_DOCUMENT, SPLIT_SENTENCE = 16, 40
#: Sentences of more than twice so many tokens may be cut inside, at multiples of it.
SENTENCE_STEP = 32
#: Documents are gathered into stretches of so many tokens before cuts are chosen.
STRETCH_TOKENS = 1 << 19
#: Distinct words that a Python worker remembers, about 250 MB.
_REMEMBERED_WORDS = 600_000


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size, one span after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Letters(dict):
    """Maps each letter to the characters that stand for its lower-case form's bytes in the vocabulary."""

    def __missing__(self, code: int) -> str:
        pieces = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code).lower())
        self[code] = "".join(piece for piece, _ in pieces)
        return self[code]


class WordTokenizer:
    """Token ids of whole texts, for a lower-casing byte-level BPE whose tokens never span a blank.

    Texts are split at ASCII blanks and each distinct word is tokenized once. Words of letters, with or
    without closing punctuation, go straight to the merges; all others take the tokenizer's full
    way. The result equals that of tokenizing the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        self.letters = _Letters()
        self.closes: dict[str, tuple[int, ...]] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self.places: dict[bytes, int] = {}
        self.ids, self.bounds, self.uses = np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64)

    def forget_rare(self) -> None:
        """Drop the rarer half of the words. The others count for less from now on, so that new words can take their place."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        words, sizes = np.array(list(self.places), object)[kept], np.diff(self.bounds)[kept]
        self.ids = self.ids[_spans(self.bounds[kept], sizes)]
        self.places = dict(zip(words.tolist(), range(len(words)), strict=True))
        self.bounds, self.uses = np.concatenate([[0], np.cumsum(sizes)]), self.uses[kept] // 2
        self.parts = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _stem(self, stem: str) -> tuple[int, ...]:
        letters = stem.lower() if stem.isascii() else stem.translate(self.letters)
        if (ids := self.parts.get(letters)) is None:
            ids = self.parts[letters] = tuple([t.id for t in self.merges(letters)])
        return ids

    def _word(self, word: bytes) -> Sequence[int]:
        text = word.decode("utf-8", "replace")
        if text.isalpha():
            stem = text
        else:
            stem = text.rstrip(".,;:!?")
            if not stem.isalpha():
                return self._whole(text)
        if not (stem.isascii() or (stem.lower().isalpha() and is_normalized("NFC", text))):
            return self._whole(text)
        if stem is text:
            return self._stem(stem)
        close = text[len(stem) :]
        if close not in self.closes:
            self.closes[close] = tuple(self._whole(close))
        return self._stem(stem) + self.closes[close]

    def _learn(self, words: list[bytes]) -> None:
        found = list(map(self._word, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by END_OF_DOCUMENT, and how many each text has."""
        words = pc.ascii_split_whitespace(pc.fill_null(column, ""))
        coded = words.values.dictionary_encode()
        distinct, code = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
        if len(self.places) > _REMEMBERED_WORDS:
            self.forget_rare()
        if new := [w for w in distinct if w not in self.places]:
            self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        self.uses[place] += np.bincount(code, minlength=len(place))
        sizes = np.diff(self.bounds)[place][code]
        ids = self.ids[_spans(self.bounds[place][code], sizes)]
        of_words = np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy()]
        return np.insert(ids, of_words[1:], END_OF_DOCUMENT), np.diff(of_words) + 1


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer; the words it knows serve later tasks too."""
    return WordTokenizer(path)


def cut_windows(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Choose cuts from ``places`` (ascending, from 0 to the end) with the least total cost.

    A window from cut a to cut b costs its padding, ``length - (b - a)``, and b's penalty. No two
    neighbouring places may be further apart than ``length``. The last window's padding doesn't count.
    """
    at, penalty = places.tolist(), penalties.tolist()
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, index), ascending from the front
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        best, back[i] = queue[0]
        cost[i] = best + length - here + penalty[i]
        key = cost[i] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    reach = int(np.searchsorted(places, at[-1] - length))
    i = min(range(reach, len(at) - 1), key=cost.__getitem__) if len(at) > 1 else 0
    cuts = [len(at) - 1]
    while i:
        cuts.append(i)
        i = back[i]
    return [at[c] for c in reversed(cuts)]


class Stretch(NamedTuple):
    """Consecutive documents; of the first, ``packed`` ids are already in earlier sequences.

    ``ids`` holds the ids still to be packed, ``sizes`` the size of each whole document.
    """

    docs: pa.Array
    ids: np.ndarray
    sizes: np.ndarray
    packed: int = 0

    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.packed

    def joined(self, more: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Stretch:
        docs, ids, sizes = zip((self.docs, self.ids, self.sizes), *more, strict=True)
        return Stretch(pa.concat_arrays(docs), np.concatenate(ids), np.concatenate(sizes), self.packed)

    def after(self, cut: int) -> Stretch:
        """What remains once the ids before ``cut`` are packed."""
        ends = self.ends()
        first = int(np.searchsorted(ends, cut, "right"))
        packed = cut - int(ends[first] - self.sizes[first]) if first < len(ends) else 0
        return Stretch(self.docs.slice(first), self.ids[cut:], self.sizes[first:], packed)


def choose_cuts(stretch: Stretch, stops: np.ndarray, length: int) -> list[int]:
    """Ends of windows over a stretch; ``stops`` are the ids that end a sentence."""
    ends = stretch.ends()
    places = np.union1d(np.append(ends, 0), np.flatnonzero(np.isin(stretch.ids, stops)) + 1)
    step = min(SENTENCE_STEP, length)
    wide = np.flatnonzero(np.diff(places) > 2 * step)
    forced = np.concatenate([np.empty(0, np.int64), *(np.arange(places[g] + step, places[g + 1], step) for g in wide)])
    places = np.union1d(places, forced)
    penalties = np.full(len(places), SPLIT_DOCUMENT)
    penalties[np.searchsorted(places, ends)] = 0
    penalties[np.searchsorted(places, forced)] = SPLIT_SENTENCE
    return cut_windows(places, penalties, length)


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _pieces(stretch: Stretch, cuts: list[int], sequence: int) -> pa.RecordBatch:
    """A row for each document's share of each window, up to the last cut."""
    ends = stretch.ends()
    borders = np.union1d(ends[ends < cuts[-1]], cuts)
    begins = np.append(0, borders[:-1])
    doc = np.searchsorted(ends, begins, "right")
    window = np.searchsorted(cuts, begins, "right")
    raw = stretch.ids[: cuts[-1]].astype("<u4").tobytes()
    return pa.RecordBatch.from_arrays(
        [
            stretch.docs.take(pa.array(doc)),
            pa.array(begins - (ends - stretch.sizes)[doc]),
            pa.array(borders - begins),
            pa.array([raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), borders.tolist(), strict=True)], pa.binary()),
            pa.array(stretch.sizes[doc]),
            pa.array(window + sequence),
            pa.array(begins - np.append(0, cuts)[window]),
        ],
        schema=_PIECES,
    )


def _halve_last(cuts: list[int]) -> list[int]:
    """Cut the last window into windows of a power of two tokens, the largest first."""
    place = cuts[-2] if len(cuts) > 1 else 0
    rest, out = cuts[-1] - place, cuts[:-1]
    while rest:
        part = 1 << (rest.bit_length() - 1)
        place, rest = place + part, rest - part
        out.append(place)
    return out


def pack_documents(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row for each piece: a run of one document's ids within one sequence.

    ``ids`` holds the piece's token ids as little-endian 32-bit words, ``start`` counts the
    document's ids before it, and ``offset`` is its place in the sequence. Sequences shorter than
    ``length`` are to be padded, except those of a power of two tokens.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        ends = [tokenizer.tokenizer.encode(x, add_special_tokens=False).ids for x in (".", "!", "?")]
        stops = np.array([x[0] for x in ends if len(x) == 1])
        sequence = TaskContext.get().partitionId() << 33
        stretch = Stretch(pa.array([], pa.int64()), np.empty(0, np.int64), np.empty(0, np.int64))
        waiting, tokens = [], 0
        for batch in batches:
            for piece in textbytes.slices(batch.column(1)):
                own = batch.column(0).slice(piece.offset - batch.column(1).offset, len(piece))
                waiting.append((own, *tokenizer.encode(piece)))
                tokens += len(waiting[-1][1])
                if tokens < STRETCH_TOKENS:
                    continue
                stretch = stretch.joined(waiting)
                cuts = choose_cuts(stretch, stops, length)[:-1]  # the last window goes on in the next stretch
                yield _pieces(stretch, cuts, sequence)
                stretch, sequence = stretch.after(cuts[-1]), sequence + len(cuts)
                waiting, tokens = [], 0
        stretch = stretch.joined(waiting)
        if len(stretch.ids):
            yield _pieces(stretch, _halve_last(choose_cuts(stretch, stops, length)), sequence)

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECES)


def tokenizer_file() -> str:
    """The vocabulary used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
