"""Header handling and wide-to-long reshaping of one-hot tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, commas and spaces are safe."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_name(name: str | None) -> str:
    """The name's runs of ASCII letters and digits joined by ``_``; ``unnamed_col`` if it has none."""
    return "_".join(re.findall("[0-9A-Za-z]+", name or "")) or "unnamed_col"


def sanitized_names(names: Sequence[str]) -> list[str]:
    """Sanitised names, made unique: later collisions get ``_2``, ``_3`` in order."""
    out: list[str] = []
    seen: dict[str, int] = {}
    taken: set[str] = set()
    for n in names:
        base = sanitize_name(n)
        candidate = base
        if candidate in taken:
            k = seen.get(base, 1)
            while True:
                k += 1
                candidate = f"{base}_{k}"
                if candidate not in taken:
                    break
            seen[base] = k
        taken.add(candidate)
        out.append(candidate)
    return out


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its sanitised, unique form (metadata only)."""
    return df.toDF(*sanitized_names(df.columns))


def find_column(df: DataFrame, wanted: str) -> str:
    """The first column whose name, trimmed and lower-cased, equals ``wanted``.

    Raises ``ValueError`` naming the missing column when there is none.
    """
    for c in df.columns:
        if c.strip().lower() == wanted.lower():
            return c
    raise ValueError(f"column {wanted!r} not found among {df.columns}")


def resolve_columns(df: DataFrame, id_col: str = "category_list") -> tuple[str, list[str]]:
    """Split a one-hot table into its id column and the value columns."""
    cat = find_column(df, id_col)
    return cat, [c for c in df.columns if c != cat]


def unpivot_dynamic(
    df: DataFrame, id_col: str, var_name: str = "column_name", value_name: str = "flag"
) -> DataFrame:
    """Wide to long over every column but ``id_col``; values cast to string.

    Plans as a single Expand node: no shuffle, one pass over the table.
    """
    value_cols = [c for c in df.columns if c != id_col]
    cast = df.select(
        F.col(quote(id_col)).alias(id_col),
        *[F.col(quote(c)).cast("string").alias(c) for c in value_cols],
    )
    return cast.unpivot([quote(id_col)], [quote(c) for c in value_cols], var_name, value_name)


def unpivot_static(
    df: DataFrame,
    id_col: str,
    labelled_cols: Sequence[tuple[str, str]],
    var_name: str = "column_name",
    value_name: str = "flag",
) -> DataFrame:
    """Wide to long over a fixed list of (label, column) pairs, by ``stack``."""
    parts = []
    for label, c in labelled_cols:
        lit = label.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"'{lit}', CAST({quote(c)} AS STRING)")
    expr = f"stack({len(labelled_cols)}, {', '.join(parts)}) AS ({var_name}, {value_name})"
    return df.select(F.col(quote(id_col)).alias(id_col), F.expr(expr))


def unpivot_positional(
    df: DataFrame, id_col: str, value_cols: Sequence[str] | None = None
) -> DataFrame:
    """Wide to long by position: (id, position, column_name, flag).

    The names travel in a literal array indexed by the same position as the
    values, so a NULL value never shifts the label of the ones after it.
    """
    cols = list(value_cols) if value_cols is not None else [c for c in df.columns if c != id_col]
    names = F.array(*[F.lit(c) for c in cols])
    values = F.array(*[F.col(quote(c)).cast("string") for c in cols])
    return df.select(
        F.col(quote(id_col)).alias(id_col),
        F.posexplode(values).alias("position", "flag"),
        names.alias("_names"),
    ).select(
        id_col,
        F.col("position").cast("int").alias("position"),
        F.get(F.col("_names"), F.col("position")).alias("column_name"),
        "flag",
    )


def label_column(c: Column, style: str = "spaced") -> Column:
    """Column form of :func:`fundlens.functions.sector_label`."""
    if style == "spaced":
        return F.lower(F.regexp_replace(c, "_", " "))
    if style == "words":
        return F.lower(F.trim(F.regexp_replace(c, "[^0-9A-Za-z]+", " ")))
    if style == "alnum":
        return F.lower(F.regexp_replace(c, "[^0-9A-Za-z]+", ""))
    raise ValueError(f"unknown label style {style!r}")
