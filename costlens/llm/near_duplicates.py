"""Near-duplicate detection with b-bit MinHash.

Two documents are linked if their sets of word shingles overlap by at least a given share of
their union; documents that links connect form a component. In steps:

1. Each text is reduced to the minima of 128 hash functions over its whole shingle set: band
   keys of several minima each (32 keys of four for an overlap of 80 %), and a signature of the minima's low four bits, packed in bit planes.
   Texts with equal sets count as one from here on.
2. Texts that share a band are candidates. A pair with the required overlap shares none with a
   probability under one in ten million. Every candidate is first compared only with the smallest
   one of its band, so a band of any size gives no more pairs than it has texts.
3. Where a band still holds several components, all pairs between them are compared, in
   blocks of texts, and never as rows of pairs: first their signatures, then, for texts that may
   have a link, their full sets.

Signatures are compared by counting equal bits, corrected for low bits that agree by chance;
pairs that could reach the overlap are confirmed on their full sets.

Defined results for odd input: null, empty and blank texts have no shingles and no links; a text
with fewer words than a shingle is one shingle. Repeated rows are copies of each other. Rows that
share an id but not the text count as one document that holds either text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import textbytes
from costlens.plans.workspace import new_run_dir

HASHES = 128
LOW_BITS = 4
#: The chance that a pair with just the required overlap shares no band.
MISSED = 1e-7
#: Texts compared at once, by their signatures and by their full sets.
SIGNATURE_BLOCK, SET_BLOCK = 512, 64
_rng = np.random.default_rng(17)
_FACTORS = _rng.integers(0, 1 << 64, (HASHES, 1), np.uint64) | np.uint64(1)
_TERMS = _rng.integers(0, 1 << 64, (HASHES, 1), np.uint64)


def band_rows(percent: int) -> int:
    """Minima in each band key: as many as find pairs that overlap by ``percent`` almost surely."""
    share = percent / 100
    rows = [r for r in range(1, HASHES + 1) if (1 - share**r) ** (HASHES // r) <= MISSED]
    if not rows or percent > 100:
        raise ValueError(f"percent must lie between 12 and 100, not {percent}")
    return max(rows)


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    texts = textbytes.flat(column)
    words = textbytes.find_words(texts, textbytes.UNSPACED)
    hashes = textbytes.word_hashes(texts, words)
    runs = textbytes.shingle_hashes(hashes, shingle_words)
    out = []
    for a, b in zip(words.bounds, words.bounds[1:], strict=False):
        own = runs[a : b - shingle_words + 1] if b - a >= shingle_words else textbytes.shingle_hashes(hashes[a:b], b - a)
        out.append(np.unique(own))
    return out


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 2048):
        np.minimum(low, (_FACTORS * shingles[first : first + 2048] + _TERMS).min(1), out=low)
    return low


def _signed(shingles: list[np.ndarray], rows: int) -> pa.StructArray:
    count = HASHES // rows
    minima = textbytes.mix(np.stack([_minima(s) for s in shingles]))
    bands = textbytes.mix(minima[:, : count * rows].reshape(len(shingles), count, rows) * np.arange(1, 2 * rows, 2, dtype=np.uint64)).sum(2)
    bands = textbytes.mix(bands + np.arange(count, dtype=np.uint64))
    planes = [np.packbits((minima >> np.uint64(p)) & np.uint64(1) == 1, axis=1) for p in range(LOW_BITS)]
    signature = np.concatenate(planes, 1).view(np.int64)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (bands.view(np.int64), signature)]
    digests = [np.array([textbytes.mix(s).sum(), textbytes.mix(s ^ np.uint64(1 << 40)).sum()]).tobytes() for s in shingles]
    sizes = pa.array([len(s) for s in shingles], pa.int64())
    return pa.StructArray.from_arrays([sizes, pa.array(digests, pa.binary()), *lists], ["size", "digest", "bands", "signature"])


def _signer(shingle_words: int, rows: int):
    @F.arrow_udf("struct<size: long, digest: binary, bands: array<long>, signature: array<long>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_signed(shingle_sets(piece, shingle_words), rows) for piece in textbytes.slices(batch)]
            yield pa.concat_arrays(parts) if parts else _signed([np.empty(0, np.uint64)], rows).slice(1)

    return sign


def _set_maker(shingle_words: int):
    @F.arrow_udf("array<long>")
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [s.view(np.int64) for piece in textbytes.slices(batch) for s in shingle_sets(piece, shingle_words)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *sets])))

    return make


def _likely(x: str, y: str, percent: int) -> str:
    """SQL: could the texts ``x`` and ``y`` overlap enough, by their sizes and signatures?

    The estimate may be too low by six standard deviations.
    """
    words = HASHES // 64
    differ = [" | ".join(f"({x}.signature[{p * words + h}] ^ {y}.signature[{p * words + h}])" for p in range(LOW_BITS)) for h in range(words)]
    equal = f"({HASHES} - {' - '.join(f'bit_count({d})' for d in differ)}) / {HASHES}D"
    chance = 2.0**-LOW_BITS
    share = percent / 100
    least = share - 6 * (share * (1 - share) / HASHES) ** 0.5
    return (
        f"100 * least({x}.size, {y}.size) >= {percent} * greatest({x}.size, {y}.size)"
        f" and ({equal} - {chance}D) / {1 - chance}D >= {least}D"
    )


def _linked(x: str, y: str, percent: int) -> str:
    """SQL: do the texts ``x`` and ``y`` overlap enough? Their full sets are compared last."""
    shared = f"size(array_intersect({x}.shingles, {y}.shingles))"
    return f"{_likely(x, y, percent)} and {100 + percent} * {shared} >= {percent} * ({x}.size + {y}.size)"


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _discard(spark: SparkSession, path: str) -> None:
    """Free the space of an intermediate table that this run wrote and no later step reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (columns a and b); equal roots are connected.

    Each round moves every node to the first of itself and its neighbours, by id at first and then in
    an order drawn anew, and keeps the links between different places; their number falls
    by a constant factor each time.
    """
    both = links.union(links.select("b", "a")).distinct()
    moves = []
    current = _saved(both, f"{folder}/links-0")
    while not current.isEmpty():
        k = len(moves)
        rank = (lambda c: F.struct(F.col(c).alias("r"), F.col(c).alias("n"))) if k == 0 else (lambda c, k=k: F.struct(F.xxhash64(c, F.lit(k)).alias("r"), F.col(c).alias("n")))
        first = current.groupBy("a").agg(F.min(rank("b")).alias("b"))
        move = _saved(first.select(F.col("a").alias("node"), F.least(rank("a"), F.col("b"))["n"].alias("root")), f"{folder}/moves-{k}")
        ends = [move.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in "ab"]
        moved = current.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
        current = _saved(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), f"{folder}/links-{k + 1}")
        moves.append(move)
    if not moves:
        return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.select(F.col("node").alias("at"), F.col("root").alias("final"))
        roots = move.join(later, move["root"] == later["at"], "left").select("node", F.coalesce("final", "root").alias("root"))
    return roots


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _blocks(members: DataFrame, texts: DataFrame, block: int) -> DataFrame:
    """Members of bands that hold several components, with all of ``texts``, in blocks of about ``block``.

    A large component has blocks of its own (``own``), since its texts need no comparison with each
    other; small ones share blocks.
    """
    sizes = members.groupBy("band", "root").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") <= block, F.col("n"))
    bands = sizes.groupBy("band").agg(F.count("*").alias("roots"), F.sum(small).alias("small")).where("roots > 1")
    dealt = members.join(sizes.join(bands, "band"), ["band", "root"])
    dealt = dealt.select(
        "band",
        "node",
        "root",
        F.when(F.col("n") > block, F.col("root")).alias("own"),
        F.when(F.col("n") > block, F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / block)))
        .otherwise(F.pmod(F.xxhash64("root"), F.ceil(F.col("small") / block)))
        .alias("part"),
    )
    text = F.struct("root", *texts.columns)
    return dealt.join(texts, "node").groupBy("band", "own", "part").agg(F.collect_list(text).alias("texts"))


def _pairs(blocks: DataFrame) -> DataFrame:
    """Blocks ``a`` and ``b`` of the same band, but for those of one large component."""
    return blocks.alias("a").join(blocks.alias("b"), F.expr("a.band = b.band and not (a.own <=> b.own and a.own is not null)"))


def _with_likely_links(members: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    """The members of each band that may have a link to another component in it.

    This needs signatures only, and spares most members the comparison of full sets.
    """
    likely = f"filter(a.texts, x -> exists(b.texts, y -> x.root <> y.root and {_likely('x', 'y', percent)}))"
    blocks = _blocks(members, kinds.select("node", "size", "signature"), SIGNATURE_BLOCK)
    found = _pairs(blocks).select("a.band", "a.own", "a.part", F.expr(likely).alias("found")).where("size(found) > 0")
    found = found.groupBy("band", "own", "part").agg(F.collect_list(F.expr("transform(found, x -> struct(x.node, x.root))")).alias("found"))
    return found.select("band", F.inline(F.array_distinct(F.flatten("found"))))


def _links_between_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs of components with at least one link between their texts."""
    found = f"""
        array_distinct(flatten(transform(a.texts, x -> transform(
            filter(b.texts, y -> x.root <> y.root and {_linked("x", "y", percent)}),
            y -> struct(least(x.root, y.root) as a, greatest(x.root, y.root) as b)))))"""
    once = F.expr("struct(a.own, a.part) <= struct(b.own, b.part)")
    return _pairs(blocks).where(once).select(F.inline(F.expr(found))).distinct()


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) of every row.

    ``percent`` is the overlap that links two documents, 12 at least; lower values compare many more pairs.
    Intermediate tables are written to the session's shared checkpoint folder.
    """
    sign = _signer(shingle_words, band_rows(percent))
    folder = new_run_dir(documents.sparkSession, "near-duplicates")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = _saved(rows.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), f"{folder}/signed")
    kinds = signed.where("size > 0 and doc_id is not null").groupBy("digest")
    kinds = _saved(kinds.agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("size", "bands", "signature"))), f"{folder}/kinds")

    banded = kinds.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot <> last")
    members = _saved(banded.join(shared.select("band", "pivot"), "band"), f"{folder}/members")
    candidates = members.select("node").distinct()
    sets = rows.join(candidates, rows["doc_id"] == candidates["node"]).select("node", _set_maker(shingle_words)("text").alias("shingles"))
    texts = _saved(sets.join(kinds.select("node", "size", "signature"), "node"), f"{folder}/texts")

    stars = members.where("node <> pivot").select("node", "pivot").distinct()
    packed = F.struct("size", "signature", "shingles")
    nodes, pivots = texts.select("node", packed.alias("x")), texts.select(F.col("node").alias("pivot"), packed.alias("y"))
    linked = stars.join(nodes, "node").join(pivots, "pivot").where(_linked("x", "y", percent))
    roots = connected_components(linked.select(F.col("node").alias("a"), F.col("pivot").alias("b")), f"{folder}/stars")

    left = _with_likely_links(_with_roots(members.select("band", "node"), roots), kinds, percent)
    blocks = _saved(_blocks(_saved(left, f"{folder}/left"), texts, SET_BLOCK), f"{folder}/blocks")
    _discard(documents.sparkSession, f"{folder}/texts")
    merged = connected_components(_links_between_blocks(blocks, percent), f"{folder}/rest")
    final = _with_roots(kinds.select("node", "digest"), roots)
    merged = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
    final = final.join(merged, "root", "left").select("node", "digest", F.coalesce("top", "root").alias("top"))
    components = final.groupBy("top").agg(F.min("node").alias("component_id"))
    labels = final.join(components, "top").select("digest", "component_id")
    out = signed.select("doc_id", F.col("size").alias("n_shingles"), "digest").join(labels, "digest", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """The component of every document by its pairs of neighbouring words; the smallest id is kept."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
