"""Latest (or earliest) row per key as an aggregation.

``max(struct(order..., payload...))`` picks the row that sorts last with a
partial aggregate on the map side, so a hot key costs one combined value per
task instead of a window that gathers the whole key in one place. Struct
comparison is field by field with NULL lowest, which is ascending order with
NULLs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
                 first: bool = False) -> DataFrame:
    """One row per key: the row that sorts last (or first) by ``order``.

    Returns the key columns followed by ``payload`` columns (order columns may
    appear in ``payload``).
    """
    keys, order, payload = list(keys), list(order), list(payload)
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    agg = F.min if first else F.max
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("row_"))
    return picked.select(*keys, *[F.col("row_")[f"p{i}"].alias(c) for i, c in enumerate(payload)])
