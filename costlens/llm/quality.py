"""Quality rules: a table of thresholds, compiled into one projection of Spark functions.

Each rule bounds the ratio of two measures of the whole text, such as symbols per word. A
text passes if it keeps to every rule; the names of broken rules are returned with it. Texts are
measured where they lie, without a shuffle.

The stop-word rule holds only for languages whose stop words are listed, and for texts with no language given.

Defined results for odd input: null, empty and blank texts have zero words and fail. Rules
whose divisor is 0 are kept to. Repeated rows are measured each for itself. Five-word windows are
compared by 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
#: Frequent function words of these languages.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was which with "
    "au ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das den der des die ein eine für ich im ist mit nicht sich sie und von zu "
    "como con del el es esta las lo los más no para por se su una y"
).split()


class Rule(NamedTuple):
    """``least * divisor <= measure <= most * divisor``; an open side is None."""

    name: str
    measure: str
    divisor: str
    least: float | None
    most: float | None


#: A text that breaks one of these is no prose at all.
BASE_RULES = (
    Rule("too_short", "n_words", "one", 10, None),
    Rule("repeats_itself", "n_repeat_words", "n_words", None, 0.2),
)
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 20),
    Rule("symbols", "n_symbols", "n_words", None, 0.25),
    Rule("stop_words", "n_stop_words", "n_listed_words", 0.01, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def broken_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured text breaks, as an array."""

    def broken(r: Rule) -> Column:
        measure, divisor = F.col(r.measure), F.lit(1) if r.divisor == "one" else F.col(r.divisor)
        below = measure < r.least * divisor if r.least is not None else F.lit(False)
        above = measure > r.most * divisor if r.most is not None else F.lit(False)
        return F.when(below | above, F.lit(r.name))

    return F.array_compact(F.array(*(broken(r) for r in rules)))


def _repeated_words(windows: str) -> Column:
    """Words inside windows found twice or more, from windows sorted by hash, then place."""
    found = F.expr(f"filter({windows}, (w, k) -> w.hash <=> get({windows}, k - 1).hash or w.hash <=> get({windows}, k + 1).hash)")
    places = F.sort_array(F.transform(found, lambda w: w["place"]))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def cover(seen: Column, place: Column) -> Column:
        new = F.lit(WINDOW_WORDS) - F.greatest(F.lit(0), seen["end"] - place)
        return F.struct((seen["n"] + new).alias("n"), (place + WINDOW_WORDS).alias("end"))

    return F.aggregate(places, nothing, cover, lambda seen: seen["n"])


def measure_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str | None = None) -> DataFrame:
    """``doc_id`` and the measures that rules may use.

    ``lang`` names the column with each text's language code. ``n_listed_words`` is 0 for languages without
    listed stop words.
    """
    code = F.substring_index(F.lower(F.col(lang)), "-", 1) if lang else F.lit(None).cast("string")
    listed = F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(True))
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), listed.alias("listed"))
    rows = rows.select("doc_id", "text", "listed", F.btrim("text", F.lit(BLANKS)).alias("inner"))
    words = F.when(F.col("inner") == "", F.array().cast("array<string>")).otherwise(F.split("inner", "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = rows.select("doc_id", "text", "listed", words.alias("words"), lines.alias("lines"))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    runs = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0))),
        lambda first, k: F.xxhash64(first, *(F.get("hashes", k + j) for j in range(1, WINDOW_WORDS))),
    )
    rows = rows.withColumn("runs", runs)
    ordered = F.sort_array(F.transform("runs", lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("windows", F.when(repeats, ordered))
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words("windows"), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.when(F.col("listed"), F.size("words")).otherwise(0).cast("long").alias("n_listed_words"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether it keeps to all rules."""
    measured = measure_texts(spark.read.parquet(f"{tables}/documents.parquet"), lang="lang")
    judged = measured.select("*", broken_rules(BASE_RULES).alias("base_broken"), broken_rules(PROSE_RULES).alias("prose_broken"))
    return judged.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (F.size("base_broken") > 0).alias("base_failed"),
        (F.size("base_broken") + F.size("prose_broken") == 0).alias("kept"),
        F.concat("base_broken", "prose_broken").alias("broken_rules"),
    )
