"""The analysis as a chain of named SQL views.

SQL users get every stage by name: after :func:`register_sql_pipeline`,
``SELECT * FROM master`` or ``SELECT * FROM top_countries`` works in the same
session. The stage definitions are the ``sql/*.sql`` files beside this module;
``funding_cube`` sums rounds up per company, sector and country, and every
aggregate stage reads it instead of the joined rounds. A prefix keeps the views of
several analyses apart from each other and from the session's own.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators.reshape import quote, resolve_columns
from fundlens.sources.delimited import LATIN_1, csv_view

# Stage views in dependency order; each is defined by sql/<name>.sql.
SQL_STAGES = (
    "clean_companies",
    "clean_investments",
    "mapping_long",
    "company_categories",
    "company_sectors",
    "master_base",
    "master",
    "funding_cube",
    "funding_type_avg",
    "eligible_funding_types",
    "chosen_type",
    "chosen_rounds",
    "top_countries",
    "focus_cube",
    "focus_country_rounds",
    "sector_analysis",
    "top_sector_per_country",
    "top_company_per_sector",
    "investable_companies",
)


def stage_sql(name: str) -> str:
    return resources.files("fundlens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def register_input_views(
    spark: SparkSession,
    companies_path: str,
    investments_path: str,
    mapping_path: str,
    companies_sep: str = "\t",
    encoding: str = LATIN_1,
    prefix: str = "",
) -> None:
    """Expose the three delimited files as views ``companies``, ``investments``
    and ``category_mapping``, every column read as text."""
    csv_view(spark, f"{prefix}companies", companies_path, sep=companies_sep, encoding=encoding)
    csv_view(spark, f"{prefix}investments", investments_path, sep=",", encoding=encoding)
    csv_view(spark, f"{prefix}category_mapping", mapping_path, sep=",", encoding=encoding)


def register_sql_pipeline(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Define every stage as a temporary view over the input views; return the result view.

    The mapping's sector columns are read from its header (metadata only), so
    any number of sectors works. Raises when the mapping has no category column.
    """
    if not re.fullmatch(r"[A-Za-z0-9_]*", prefix):
        raise ValueError(f"a prefix of views has letters, digits and _ only, not {prefix!r}")
    cat, sectors = resolve_columns(spark.table(f"{prefix}category_mapping"), "category_list")
    fill = {
        "prefix": prefix,
        "category_column": quote(cat),
        "sector_columns": ", ".join(quote(c) for c in sectors),
    }
    for name in SQL_STAGES:
        lines = stage_sql(name).splitlines()
        body = "\n".join(line for line in lines if not line.lstrip().startswith("--"))
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{prefix}{name}` AS {body.format(**fill)}")
    return spark.table(f"{prefix}investable_companies")


def register_stage_views(stage_frames: dict[str, DataFrame], prefix: str = "") -> None:
    """Name DataFrame stages as temporary views so SQL can query each one."""
    for name, df in stage_frames.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
