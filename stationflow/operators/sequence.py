"""Operators over each station's ordered sequence of snapshots.

Many marts compare a snapshot with the one just before or after it. A plain
``Window.partitionBy(key)`` sends all rows of a key to one task, and some keys
are hot: a numeric station id such as ``"1"`` recurs in many cities, and marts
keyed on the id alone see all of them as one sequence. These operators split
each key's sequence into time buckets (by default UTC days), run the window
per (key, bucket), and hand each bucket the one row it needs from the key's
neighbouring bucket through a small per-bucket table. No task ever holds more
than one bucket of one key.

Exact copies are folded first with :func:`collapse_copies`, a map-side
combinable aggregation, so a hot group of redelivered copies shrinks to one
row with a weight before any window shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

WEIGHT = "copies_"
_BUCKET = "seq_bucket_"
_CARRY = "seq_carry_"


def collapse_copies(df: DataFrame, columns: Sequence[str], weight: str = WEIGHT) -> DataFrame:
    """One row per distinct value of ``columns`` with ``weight`` = its number of rows.

    The condition always holds. It makes every use of the result need all of
    its columns, so that Spark scans and shuffles the rows once for all uses.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight)).where(F.col(weight) > 0)


def _edge_struct(order: Sequence[str], values: Sequence[str]) -> Column:
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(values)]
    return F.struct(*fields)


def _beside(df: DataFrame, within: WindowSpec, previous: Sequence[str], following: Sequence[str]) -> DataFrame:
    """Columns of the rows next to each row of one window."""
    cols = {f"prev_{c}": F.lag(c).over(within) for c in previous}
    cols.update({f"next_{c}": F.lead(c).over(within) for c in following})
    if previous:
        cols["has_prev"] = F.lag(F.lit(1)).over(within).isNotNull()
    if following:
        cols["has_next"] = F.lead(F.lit(1)).over(within).isNotNull()
    return df.withColumns(cols)


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | None,
               previous: Sequence[str] = (), following: Sequence[str] = (), keep_bucket: str | None = None
               ) -> DataFrame:
    """Attach values of the row just before and the row just after each row.

    ``keys`` name a sequence and ``order`` sorts it ascending with NULLs first.
    ``bucket`` must not decrease along that order (for example the UTC day of
    the first order column); without one, ``keys`` themselves must keep
    sequences short, as a day among them does. Adds ``prev_<c>`` for ``c`` in ``previous``,
    ``next_<c>`` for ``c`` in ``following``, and the flags ``has_prev`` and
    ``has_next``.

    One small aggregation gives each (key, bucket) its first and last row; a
    window over those (one row per bucket of a key) hands every bucket the last
    row of the bucket before and the first row of the bucket after as carry
    rows, and one window per (key, bucket) over rows plus carries computes both
    neighbours. With ``keep_bucket`` the bucket column stays under that name,
    so a later grouping on it reuses the window's partitioning.
    """
    keys, order = list(keys), list(order)
    previous, following = list(previous), list(following)
    values = list(dict.fromkeys(previous + following))
    if bucket is None:
        alone = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return _beside(df, alone, previous, following)
    d = df.withColumn(_BUCKET, bucket)
    edges = d.groupBy(*keys, _BUCKET).agg(F.min(_edge_struct(order, values)).alias("first_"),
                                          F.max(_edge_struct(order, values)).alias("last_"))
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = edges.select(*keys, _BUCKET, F.lag("last_").over(across).alias("before_"),
                         F.lead("first_").over(across).alias("after_"))

    def carries(edge: str, rank: int) -> DataFrame:
        return (edges.where(F.col(edge).isNotNull())
                .select(*keys, _BUCKET, *[F.col(edge)[f"v{i}"].alias(c) for i, c in enumerate(values)],
                        F.lit(rank).alias(_CARRY)))

    u = d.withColumn(_CARRY, F.lit(1))
    if previous:
        u = u.unionByName(carries("before_", 0), allowMissingColumns=True)
    if following:
        u = u.unionByName(carries("after_", 2), allowMissingColumns=True)
    within = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRY), *[F.col(c).asc_nulls_first() for c in order])
    u = _beside(u, within, previous, following).where(F.col(_CARRY) == 1).drop(_CARRY)
    return u.withColumnRenamed(_BUCKET, keep_bucket) if keep_bucket else u.drop(_BUCKET)


def adjacent(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
             bucket: Column | None, direction: str = "previous", keep_bucket: str | None = None) -> DataFrame:
    """:func:`neighbours` in one direction: ``prev_<c>``/``has_prev`` or ``next_<c>``/``has_next``."""
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    if direction == "previous":
        return neighbours(df, keys, order, bucket, previous=values, keep_bucket=keep_bucket)
    return neighbours(df, keys, order, bucket, following=values, keep_bucket=keep_bucket)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                out: str) -> DataFrame:
    """Inclusive running total of ``value`` along each key's order.

    Within a bucket the window sums rows up to the current one; the total of
    all earlier buckets of the key enters as a carry row placed first in the
    bucket, computed from a per-bucket table, so the running state never
    needs a whole key in one task.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn(_BUCKET, bucket)
    totals = d.groupBy(*keys, _BUCKET).agg(F.sum(value).alias("bucket_total"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _BUCKET, F.sum("bucket_total").over(earlier).alias(value)) \
        .where(F.col(value).isNotNull()).withColumn(_CARRY, F.lit(0))
    u = d.withColumn(_CARRY, F.lit(1)).unionByName(carry, allowMissingColumns=True)
    within = (Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRY), *[F.col(c).asc_nulls_first() for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn(out, F.sum(value).over(within))
    return u.where(F.col(_CARRY) == 1).drop(_CARRY, _BUCKET)


def running_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                 out: str, include_current: bool = True) -> DataFrame:
    """The last non-NULL ``value`` at or before each row (strictly before when
    ``include_current`` is false) along each key's order.

    Like :func:`running_sum`, earlier buckets contribute through a small
    per-bucket table of their last known value.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn(_BUCKET, bucket)
    known_edge = F.when(F.col(value).isNotNull(), _edge_struct(order, [value]))
    lasts = d.groupBy(*keys, _BUCKET).agg(F.max(known_edge).alias("edge"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, _BUCKET, F.max("edge").over(earlier)["v0"].alias("carried_"))
    end = Window.currentRow if include_current else -1
    within = (Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
              .rowsBetween(Window.unboundedPreceding, end))
    d = d.join(carried, [*keys, _BUCKET], "left")
    d = d.withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("carried_")))
    return d.drop("carried_", _BUCKET)
