"""Approximate aggregates for data too large for exact distinct counts.

Each sketch keeps a bounded state per group and merges partial states across
tasks, so the shuffle carries sketches, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    lg_config_k: int = 16,
    out: str = "approx_company_count",
) -> DataFrame:
    """Estimated distinct ``value`` count per group (NULL keys are groups), in one pass.

    A DataSketches HLL sketch per group and task (``hll_sketch_agg``) is
    merged across tasks. While a group is small the sketch keeps exact hash
    coupons, so small counts come out exact; with ``lg_config_k=16`` the
    relative standard error of large counts is about 0.4%. Each sketch is at
    most 64 KiB, so this suits groupings with a modest number of groups
    (countries, sectors). Sketches skip empty text, so a mark is put before each value.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(value)), lg_config_k)).cast("double").alias(out)
    )


def approx_quantiles_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group; each is one of the group's own values.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    rows = df.where(F.col(value).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        *keys, "n", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)]
    )


def frequent_keys(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """One row: the row count ``_n`` and ``_top``, the most frequent keys with estimated counts.

    ``approx_top_k`` keeps a bounded frequent-items summary per task (Apache
    DataSketches), merged across tasks, so the shuffle carries summaries, not
    keys. It tracks ``4 / fraction`` items, which bounds the count error to
    well under ``fraction / 10`` of all rows, and returns the ``1 / fraction``
    most frequent keys (every key holding ``fraction`` of the rows or more).
    """
    k = int(math.ceil(1.0 / fraction))
    tracked = 4 * k
    return df.select(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("_top"),
    )


def heavy_hitters(
    df: DataFrame,
    key: str,
    fraction: float = 0.01,
    out: str = "approx_line_count",
) -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, with estimated row counts.

    One pass (see :func:`frequent_keys`). Estimates never fall short of the true
    count, so a key at the threshold is not lost.
    """
    summary = frequent_keys(df, key, fraction / 2.0)
    items = summary.select("_n", F.explode("_top").alias("_it"))
    return items.where(
        F.col("_it.item").isNotNull()
        & (F.col("_it.count") >= F.lit(fraction) * F.col("_n"))
    ).select(F.col("_it.item").alias(key), F.col("_it.count").cast("bigint").alias(out))


def hot_key_salts(df: DataFrame, key: str, fraction: float) -> list[tuple[object, int]]:
    """(key, salts) for keys with more than ``fraction`` of the rows; no salt keeps more than that share.

    The list has at most ``1 / fraction`` entries, so it is brought to the
    driver once; both sides of a salted join then see the same salt counts.
    Shares, not row counts, decide, so tables of any size get the same plan.
    """
    found = frequent_keys(df, key, fraction / 2.0).select("_n", F.explode("_top").alias("_it"))
    hot = found.where(F.col("_it.item").isNotNull() & (F.col("_it.count") > F.lit(fraction) * F.col("_n")))
    return [(r[0], math.ceil(r[1])) for r in hot.select("_it.item", F.col("_it.count") / F.col("_n") / fraction).collect()]
