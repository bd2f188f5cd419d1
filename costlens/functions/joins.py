"""Join helpers that keep broadcasts bounded.

A side is broadcast only when an upper bound on its row count is known
and below a limit (``costlens.broadcast.maxRows``, default one million).
Above the limit the join is left to a shuffle join, where adaptive
execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "costlens.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_row_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast when it holds at most ``max_rows`` rows, within the limit."""
    return F.broadcast(df) if max_rows <= broadcast_row_limit(df) else df


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, by: list[str], keys: int,
                 spread: int = 64, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key``, which holds one row for each of at most ``keys`` keys.

    ``how`` is ``inner`` or ``left``.

    Above the broadcast limit each key's rows are spread over ``spread`` parts by the columns ``by``, and
    its one row is repeated for each, so a key with a large share of the rows is never gathered in one task.
    """
    if keys <= broadcast_row_limit(per_key):
        return rows.join(F.broadcast(per_key), key, how)
    parts = F.sequence(F.lit(0), F.lit(spread - 1))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(spread)).cast("int"))
    return dealt.join(per_key.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part")
