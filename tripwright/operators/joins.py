"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in bytes of its values as text, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 32 << 20


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup when it is small.

    The lookup's size is measured first (a cheap job over a filtered, pruned
    scan). Within the bound the big side is joined in place with no shuffle;
    beyond it the join falls back to a regular shuffled join, whose hot keys
    adaptive execution splits.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    side = F.broadcast(small) if size <= max_bytes else small
    return big.join(side, on, how)
