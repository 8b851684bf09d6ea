"""Row numbers and neighbours in an order that spans many tasks.

A window function sorts each group in one task. These two operators cut a group
by ranges of its order instead, so a group of any size, or a whole table, is
numbered and compared with its neighbours in pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.tables import stored


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``_position``, from 1 in each group by ascending ``order``.

    Rows are dealt out by ranges of (group, order) and stored, so that each keeps
    its piece. Only the first group of a piece can have begun in an earlier one:
    the broadcast table of what came before has at most one row for each piece.
    """
    pieces = stored(df.repartitionByRange(*group, *order).withColumn("_piece", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begun = (
        pieces.groupBy("_piece", *group)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            F.col("_piece").alias("_in"),
            *[F.col(c).alias(f"_group_{c}") for c in group],
            F.sum("_rows").over(earlier).alias("_before"),
        )
        .where("_before > 0")
    )
    same = reduce(
        lambda on, c: on & F.col(c).eqNullSafe(F.col(f"_group_{c}")), group, F.col("_piece") == F.col("_in")
    )
    inside = F.row_number().over(Window.partitionBy("_piece", *group).orderBy(*order))
    return (
        pieces.withColumn("_inside", inside)
        .join(F.broadcast(begun), same, "left")
        .select(*df.columns, (F.col("_inside") + F.coalesce("_before", F.lit(0))).alias("_position"))
    )


def overlapping_blocks(numbered: DataFrame, reach: int, size: int = 100_000) -> DataFrame:
    """Rows of :func:`number_rows` in blocks of ``size`` positions, with ``_block`` and ``_own``.

    The ``reach`` rows on either side of a block come with it, marked as not its
    own. A window over (group, ``_block``) by ``_position`` then shows each own row
    all neighbours within reach.
    """
    block = lambda shift: F.floor((F.col("_position") - 1 + shift) / size)
    return numbered.withColumn(
        "_block", F.explode(F.array_distinct(F.array(block(0), block(-reach), block(reach))))
    ).withColumn("_own", F.col("_block") == block(0))
