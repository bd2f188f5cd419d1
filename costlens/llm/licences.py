"""Licence detection by canonical digests.

Texts that differ only in case, punctuation, spacing, copyright lines or equivalent spellings
have the same canonical form. Its digest is joined with the digests of known licences. The same is
done with each line of a text, which finds the notices that documents carry, such as "Released
under the MIT License." A notice is known by the licence's name, whatever words lead to it.

A copyright line has a year, or a copyright sign beside the word. "(c)" alone without a year may be an item
of a list, and the word alone may be part of a sentence; both stay.

All work is one projection and a broadcast join with the list of known licences, which is fixed
and small; no document is shuffled.

Defined results for odd input: null, empty and blank texts, and texts of copyright lines alone, have an
empty form and no licence. Repeated rows get equal results.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices that stand for a licence, one to a line, as projects print them.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-2-Clause": ["SPDX-License-Identifier: BSD-2-Clause", "Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["SPDX-License-Identifier: BSD-3-Clause", "Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
}
#: Names of licences after "licensed under the" and the like. {} is the version, with or without "v" or "version".
NAMES = {
    "0BSD": ["0BSD", "BSD Zero Clause", "Zero-Clause BSD"],
    "Apache-2.0": ["Apache License {}", "Apache Software License {}", "Apache {}", "ASL {}"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "CC-BY-4.0": ["CC BY {}", "Creative Commons Attribution {}", "Creative Commons Attribution {} International"],
    "CC-BY-NC-4.0": ["CC BY-NC {}", "Creative Commons Attribution-NonCommercial {}", "Creative Commons Attribution-NonCommercial {} International"],
    "CC-BY-SA-4.0": ["CC BY-SA {}", "Creative Commons Attribution-ShareAlike {}", "Creative Commons Attribution-ShareAlike {} International"],
    "CC0-1.0": ["CC0", "CC0 {}", "CC0 {} Universal", "Creative Commons Zero {}", "Creative Commons Zero {} Universal"],
    **{f"GPL-{v}": ["GNU General Public License {}", "GNU GPL {}", "GPL {}"] for v in ("1.0", "2.0", "3.0")},
    "ISC": ["ISC"],
    "LGPL-2.0": ["GNU Library General Public License {}", "GNU LGPL {}", "LGPL {}"],
    **{f"LGPL-{v}": ["GNU Lesser General Public License {}", "GNU LGPL {}", "LGPL {}"] for v in ("2.1", "3.0")},
    "MIT": ["MIT", "Expat"],
    "MPL-1.1": ["Mozilla Public License {}", "MPL {}"],
    "MPL-2.0": ["Mozilla Public License {}", "MPL {}"],
    "Zlib": ["zlib"],
}
#: What may follow a name, and what may follow the name of a GNU licence.
ENDINGS = ("", " License", ' (the "License")')
GNU_ENDINGS = (*ENDINGS, " only", " or later", " or any later version", " or (at your option) any later version")
_LEAD_IN = (
    "(?m)^ ?(?:(?:(?:this|the) (?:[\\p{L}\\p{N}]+ ){1,4}(?:is|are) )?(?:licensed|released|distributed|published|provided|made available|available)"
    " under (?:the terms (?:and conditions )?of )?(?:the |an? )?|spdx license identifier |license )([^\\n]+)$"
)
#: The line that ends a licence's terms; copies often leave out what follows it, or the line too.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Title lines that may stand above a licence's text.
TITLES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Zlib": ["zlib License"],
}
#: Spellings that licence texts use for the same thing, after lower-casing: pattern and common form.
SPELLINGS = (
    ("licen[cs]e", "license"),
    ("copyright owner", "copyright holder"),
    ("non-?commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"),
    ("https?://(www\\.)?(fsf\\.org)?", ""),
    ("&", " and "),
    ("[56][0-9]+ (franklin|temple|mass) [^\\n]{0,80}usa", ""),
)
_COPYRIGHT_LINE = (
    "(?m)^[^\\p{L}\\n]*(?:(?:copyright|\\(c\\)|©)[^\\n]*(?:[0-9]{4}|yyyy)[^\\n]*|(?:©|copyright[^\\p{L}\\n]*(?:\\(c\\)|©)|\\(c\\) *copyright)[^\\n]*"
    "|all rights reserved[^\\p{L}\\n]*)$"
)


def canonical(text: Column) -> Column:
    """The canonical form of a text: its lines of lower-case words, without copyright lines."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for pattern, common in SPELLINGS:
        text = F.regexp_replace(text, pattern, common)
    return F.regexp_replace(text, "[^\\p{L}\\p{N}\\n]+", " ")


def _digest(form: Column) -> Column:
    """Digest of a canonical form without regard to its line breaks; null if it has no words."""
    words = F.btrim(F.regexp_replace(form, "\\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def _name_notices() -> list[tuple[str, str]]:
    """Each licence with every form of its names, after the word "under"."""
    rows = set()
    for licence, names in NAMES.items():
        number = licence.rpartition("-")[2]
        versions = [mark + n for n in {number, number.removesuffix(".0")} for mark in ("", "v", "v. ", "version ")]
        endings = GNU_ENDINGS if "GPL" in licence else ENDINGS
        rows |= {(licence, f"under {name.format(v)}{end}") for name in names for v in versions for end in endings}
        rows |= {(licence, f"under {name.format(v).replace(' v', 'v')}{end}") for name in names if name.endswith("PL {}") for v in versions for end in endings}
    return sorted(rows)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``digest`` of the bundled full texts and notices."""
    texts = [(p.name.removesuffix(".txt"), p.read_text()) for p in sorted(files("costlens.llm").joinpath("licence_texts").iterdir(), key=str)]
    texts += [(name, f"{title}\n{text}") for name, text in texts for title in TITLES.get(name, [])]
    texts += [(name, text.partition(END_OF_TERMS)[0] + end) for name, text in texts if END_OF_TERMS in text for end in ("", END_OF_TERMS)]
    rows = texts + [(name, notice) for name, notices in NOTICES.items() for notice in notices] + _name_notices()
    return spark.createDataFrame(rows, "licence string, text string").select("licence", _digest(canonical(F.col("text"))).alias("digest"))


def find_licences(documents: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the whole text's ``digest`` and ``licence`` (null if unknown), and ``line_licences``.

    ``known`` must be small enough to broadcast and name one licence for each digest. ``line_licences``
    lists, in order of name, the licences that single lines of the text stand for.
    """
    form = canonical(F.coalesce(F.col(text), F.lit("")))
    rows = documents.select(F.col(doc_id).alias("doc_id"), form.alias("form"))
    named_after = F.transform(F.regexp_extract_all("form", F.lit(_LEAD_IN), F.lit(1)), lambda name: F.concat(F.lit("under "), name))
    lines = F.array_distinct(F.transform(F.concat(F.split("form", "\n"), named_after), lambda line: F.sha2(F.btrim(line), 256)))
    rows = rows.select("doc_id", _digest(F.col("form")).alias("digest"), lines.alias("lines"))
    named = known.where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    rows = rows.join(F.broadcast(named), "digest", "left")
    # A map is searched from its start for each key, so the digests are dealt over 256 maps by their first two digits.
    tables = [[] for _ in range(256)]
    for digest, licence in named.collect():
        tables[int(digest[:2], 16)] += [F.lit(digest), F.lit(licence)]
    tables = F.array(*(F.create_map(*t).cast("map<string, string>") for t in tables))
    place = lambda line: F.conv(F.substring(line, 1, 2), 16, 10).cast("int") + 1
    found = F.array_compact(F.transform("lines", lambda line: F.try_element_at(F.element_at(tables, place(line)), line)))
    return rows.select("doc_id", "digest", "licence", F.sort_array(F.array_distinct(found)).alias("line_licences"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"), known_licences(spark))
