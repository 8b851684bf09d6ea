"""Delimited text sources and sinks.

The raw inputs are delimited text files with a header, decoded as ISO-8859-1,
every value read as a string. These readers are thin on purpose: Spark's CSV
source does the parsing, splits large files across tasks and prunes columns.

It can split a file only if every record is one line. Unless told, the readers
find that out first, with one pass over the lines (see :func:`has_broken_lines`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.text import DECIMAL_NUMERAL, INTEGER_NUMERAL

LATIN_1 = "ISO-8859-1"


def _reader(spark: SparkSession, sep: str, encoding: str, multi_line: bool):
    # escape='"' reads doubled quotes inside quoted fields the RFC 4180 way.
    # multiLine keeps quoted line breaks, but stops a file from being split across tasks.
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )


def has_broken_lines(spark: SparkSession, path: str, sep: str, encoding: str = LATIN_1) -> bool:
    """Whether a record may be more or less than one line, so that whole files must be parsed.

    That is so for a line break inside quotes, and also taken to be so for quotes that
    are not closed right before a separator, lone or mixed carriage returns and lines of
    nothing but separators that are blanks.
    """
    if encoding.upper().startswith(("UTF-16", "UTF-32")):
        return True
    s = re.escape(sep)
    field = f'(?:"(?:[^"]++|"")*+"|[^"{s}][^{s}]*+|)'
    line = F.regexp_replace("value", "\r$", "")
    odd = (
        (F.col("value").contains('"') & ~F.regexp_like(line, F.lit(f"(?s)\\A{field}(?:{s}{field})*+\\z")))
        | line.contains("\r")
        | F.regexp_like(line, F.lit("\\A[\\x00-\\x20]+\\z"))
    )
    returns = F.col("value").endswith("\r")
    found = spark.read.text(path, lineSep="\n").agg(F.max(odd), F.min(returns) != F.max(returns)).first()
    return bool(found[0] or found[1])


def null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Turn every value equal to one of ``tokens`` into NULL, in every column."""
    tokens = [t for t in tokens if t != ""]
    if not tokens:
        return df
    return df.select(
        *[
            F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c)
            if isinstance(df.schema[c].dataType, T.StringType)
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = LATIN_1,
    sep: str = ",",
    na_values: Sequence[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Comma-separated text with a header; every column a nullable string.

    An empty field reads as NULL; ``na_values`` names further texts that do.
    Quoted fields may hold line breaks. A file is then read by one task, so large inputs of that kind should
    come as many files; others are split. ``multi_line`` says which kind it is and saves the pass that finds out.
    """
    if multi_line is None:
        multi_line = has_broken_lines(spark, path, sep, encoding)
    df = _reader(spark, sep, encoding, multi_line).csv(path)
    return null_tokens(df, na_values)


def read_tsv(
    spark: SparkSession,
    path: str,
    encoding: str = LATIN_1,
    na_values: Sequence[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """The same as :func:`read_csv`, tab-separated."""
    return read_csv(spark, path, encoding, "\t", na_values, multi_line)


def read_delimited(
    spark: SparkSession,
    path: str,
    seps: Sequence[str] = ("\t", ","),
    encoding: str = LATIN_1,
    na_values: Sequence[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Read with the first separator that splits the header into several columns.

    Only the header line is read to decide: Spark resolves the column names
    from the first line, so trying a separator costs one tiny job.
    """
    return read_csv(spark, path, encoding, find_separator(spark, path, seps, encoding), na_values, multi_line)


def find_separator(
    spark: SparkSession, path: str, seps: Sequence[str] = ("\t", ","), encoding: str = LATIN_1
) -> str:
    """The first separator that splits the header into several columns, else the last one."""
    for sep in seps[:-1]:
        if len(_reader(spark, sep, encoding, True).csv(path).columns) > 1:
            return sep
    return seps[-1]


def csv_view(spark: SparkSession, name: str, path: str, sep: str = ",", encoding: str = LATIN_1) -> None:
    """Expose a delimited file to SQL as a temporary view called ``name``."""
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t")
    path_sql = path.replace("\\", "\\\\").replace("'", "\\'")
    multi_line = str(has_broken_lines(spark, path, sep, encoding)).lower()
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING csv OPTIONS ("
        f"path '{path_sql}', header 'true', sep '{sep_sql}', encoding '{encoding}', "
        f"quote '\"', escape '\"', multiLine '{multi_line}', inferSchema 'false')"
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False, encoding: str = "UTF-8") -> None:
    """Write ``df`` as CSV with one header line, replacing what ``path`` held.

    Values keep their outer spaces and text holding commas or quotes is quoted.
    ``single_file`` merges the output into one part file; use it only for a
    result whose size is bounded (a top-k report), never for a full table.
    Spark's commit protocol moves files into place only when the job commits,
    and a rerun overwrites everything, so a rerun after a stop leaves one
    complete result.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = LATIN_1,
    single_file: bool = False,
    max_lines: int = 500_000,
) -> None:
    """Write every column as text with a header, NULL as an empty field.

    A file holds at most ``max_lines`` rows, unless ``single_file`` asks for one. So
    many tasks can read the rows back, also where quoted line breaks keep files whole.
    """
    out = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    out = out.coalesce(1) if single_file else out
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", 0 if single_file else max_lines)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def infer_column_types(df: DataFrame, na_values: Sequence[str] = ()) -> DataFrame:
    """Guess a type per column and count missing values, in one distributed pass.

    A column is ``bigint`` when every present value is an integer numeral that
    fits 64 bits, else ``double`` when every one is a decimal numeral, else
    ``string``; an all-missing column is ``string``. Missing means NULL or one
    of ``na_values``. Returns (position, column_name, inferred_type, missing_count).
    """
    na = [t for t in na_values if t != ""]
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`").cast("string")
        missing = v.isNull() | v.isin(na) if na else v.isNull()
        present = ~missing
        is_long = v.rlike(INTEGER_NUMERAL) & v.try_cast("bigint").isNotNull()
        is_double = v.rlike(DECIMAL_NUMERAL)
        aggs += [
            F.sum(F.when(missing, 1).otherwise(0)).alias(f"m{i}"),
            F.sum(F.when(present, 1).otherwise(0)).alias(f"p{i}"),
            F.sum(F.when(present & ~is_long, 1).otherwise(0)).alias(f"nl{i}"),
            F.sum(F.when(present & ~is_double, 1).otherwise(0)).alias(f"nd{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        p, nl, nd = F.col(f"p{i}"), F.col(f"nl{i}"), F.col(f"nd{i}")
        kind = (
            F.when(p == 0, "string")
            .when(nl == 0, "bigint")
            .when(nd == 0, "double")
            .otherwise("string")
        )
        rows.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                kind.alias("inferred_type"),
                F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("bigint").alias("missing_count"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def read_inferred(
    spark: SparkSession,
    path: str,
    na_values: Sequence[str] = (),
    sep: str = ",",
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read a delimited file with missing-value markers and a type guessed per column.

    The guess comes from :func:`infer_column_types`; each column is then cast
    with ``try_cast`` so no value can fail the job.
    """
    raw = read_csv(spark, path, encoding=encoding, sep=sep, na_values=na_values)
    return with_found_types(raw, raw)


def with_found_types(sample: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with each column cast to the type that all values of ``sample`` have."""
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types(sample).collect()}
    return df.select(*[F.col(f"`{c}`").try_cast(kinds[c]).alias(c) for c in df.columns])
