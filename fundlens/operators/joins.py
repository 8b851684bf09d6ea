"""Join operators used by the analysis.

Joins are equi-joins so Spark can hash-partition or broadcast them. Only
relations with a proven size bound are broadcast by hint (a one-row choice, a
top-k key list). Everything else is left to Spark's size estimate, which
broadcasts below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles above
it, and to adaptive execution, which re-plans from real sizes and splits
skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.sketches import hot_key_salts


def lookup_with_default(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    value_col: str,
    default: str,
    null_safe: bool = False,
) -> DataFrame:
    """Left join to a lookup and fill misses with ``default``.

    A key with k lookup rows yields k rows. ``null_safe`` lets a NULL key
    match a NULL lookup key, as a pandas merge does.
    """
    lk = lookup.select(F.col(right_on).alias("_lk_key"), F.col(value_col).alias("_lk_val"))
    left_key = F.col(left_on)
    cond = left_key.eqNullSafe(lk["_lk_key"]) if null_safe else left_key == lk["_lk_key"]
    out = df.join(lk, cond, "left")
    return out.withColumn(value_col, F.coalesce(F.col("_lk_val"), F.lit(default))).drop(
        "_lk_key", "_lk_val"
    )


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str] | str, *, bounded: bool) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (uncorrelated ``IN``).

    NULL never matches. ``bounded`` states that ``keys`` has a fixed, small
    size (a top-k list, a single choice), which makes the broadcast safe.
    """
    on = [on] if isinstance(on, str) else list(on)
    k = keys.select(*on).distinct() if not bounded else keys.select(*on)
    if bounded:
        k = F.broadcast(k)
    return df.join(k, on, "left_semi").select(*[df[c] for c in df.columns])


def anti_join(df: DataFrame, keys: DataFrame, cond: Column | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``keys`` (``NOT IN`` without NULL surprises)."""
    return df.join(keys, cond, "left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other; the right key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        part = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    salts: Sequence[tuple[object, int]],
    spread_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join (inner, left, left_semi or left_anti) that spreads hot keys over several tasks.

    ``salts`` lists (key, number of salts) for the hot keys; it is short (see
    :func:`fundlens.operators.sketches.hot_key_salts`) and is broadcast. A
    hot key's fact rows take a salt from a hash of ``spread_cols`` and its
    dimension rows are repeated once per salt, so the key's rows are split
    over that many join tasks. Other keys keep salt 0 and join as usual.
    With no hot key this is the plain join.
    """
    if not salts:
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    spark = fact.sparkSession
    key_type = fact.schema[fact_key].dataType.simpleString()
    h = F.broadcast(spark.createDataFrame(list(salts), f"_hk {key_type}, _salts int"))
    f = fact.join(h, fact[fact_key] == h["_hk"], "left")
    # A hash of row columns, not a random number, so a recomputed task gives
    # every row the same salt again.
    spread = F.xxhash64(*[F.col(c) for c in spread_cols])
    f = f.withColumn(
        "_salt", F.when(F.col("_salts") > 1, F.pmod(spread, F.col("_salts"))).otherwise(F.lit(0)).cast("int")
    ).drop("_hk", "_salts")
    d = dim.join(h, dim[dim_key] == h["_hk"], "left")
    d = d.withColumn(
        "_dim_salt",
        F.explode(
            F.when(F.col("_salts") > 1, F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop("_hk", "_salts")
    out = f.join(d, (f[fact_key] == d[dim_key]) & (f["_salt"] == d["_dim_salt"]), how)
    return out.drop("_salt", "_dim_salt")


def skew_safe_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    spread_cols: Sequence[str],
    how: str = "inner",
    hot_key_fraction: float = 1e-3,
) -> DataFrame:
    """Look for keys with more than ``hot_key_fraction`` of the fact rows, then join with these spread out."""
    salts = hot_key_salts(fact.select(fact_key), fact_key, hot_key_fraction)
    return salted_join(fact, dim, fact_key, dim_key, salts, spread_cols, how)
