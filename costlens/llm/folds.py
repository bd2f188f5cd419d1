"""The fixed third of the documents that no model learns from, so that accuracy can be measured on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """True for the held-out third, dealt by a checksum of the id; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
