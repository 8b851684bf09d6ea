"""Top-k and top-1-per-group operators.

Top-1 per group is written as an aggregation (``min`` over a struct whose
leading fields encode the ordering). Spark then computes a partial winner in
every map task and shuffles one row per group and task, so a group holding a
third of all rows costs no more than any other: nothing is collected into one
task. Ranking with ties runs on already aggregated, small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key. ``descending`` keys must be numeric."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def desc(c: str, nulls_last: bool = True) -> Order:
    return Order(c, True, nulls_last)


def asc(c: str, nulls_last: bool = True) -> Order:
    return Order(c, False, nulls_last)


def _sort_fields(order: Sequence[Order]) -> list[Column]:
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        # The flag orders NULL before or after every value; the value itself is
        # negated for descending keys so that a plain minimum picks the winner.
        fields.append((c.isNull() if o.nulls_last else c.isNotNull()).alias(f"_n{i}"))
        fields.append((-c if o.descending else c).alias(f"_v{i}"))
    return fields


def sort_columns(order: Sequence[Order]) -> list[Column]:
    out = []
    for o in order:
        c = F.col(o.column)
        if o.descending:
            out.append(c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first())
    return out


def winner_struct(order: Sequence[Order], payload: Sequence[str]) -> Column:
    """A struct whose minimum over a group is the group's first row by ``order``."""
    return F.struct(*_sort_fields(order), *[F.col(p).alias(p) for p in payload])


def top1_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    payload: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Exactly one row per group: the first by ``order`` (full tie-break assumed).

    ``where`` restricts the candidates; a group with no candidate gives no row.
    """
    w = winner_struct(order, payload)
    if where is not None:
        w = F.when(where, w)
    best = df.groupBy(*keys).agg(F.min(w).alias("_best"))
    best = best.where(F.col("_best").isNotNull())
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_k(df: DataFrame, order: Sequence[Order], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; Spark plans this as a bounded top-k."""
    return df.orderBy(*sort_columns(order)).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Order], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based position."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top1_with_ties(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Every row of a group whose ``metric`` equals the group's largest value.

    Meant for aggregated inputs (one row per country and sector), where a
    window per group is small.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (NULL keys are one group).

    Written as a partial aggregation, so duplicates are reduced before the
    shuffle and a hot key never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    return top1_per_group(df, keys, [asc(order_col)], others).select(*df.columns)
