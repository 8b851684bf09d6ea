"""Runnable jobs: each takes a SparkSession and the folder holding the inputs.

The folder holds ``companies.parquet``, ``investments.parquet`` and
``category_mapping.parquet``: the raw text of the three source files, every
column a string, plus ``src_order`` (the line position in the source file).
Each job returns a DataFrame; the caller decides on the action or sink. Jobs that
join rounds one by one first look for companies holding many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import components as cc
from fundlens.operators.joins import semi_join
from fundlens.operators.sketches import (
    approx_distinct_per_group,
    approx_quantiles_per_group,
    heavy_hitters,
)
from fundlens.options import CTE_VENTURE, DEFAULT, AnalysisOptions
from fundlens.plans import flagship, history, outlook, reports, stages
from fundlens.sources.delimited import write_csv
from fundlens.sources.tables import read_inputs, read_table, fresh_folder
from fundlens.functions.text import normalize_key, url_host

# Sector columns of the standard mapping layout, in header order.
STANDARD_SECTOR_COLUMNS = [
    "automotive_sports", "blanks", "cleantech_semiconductors", "entertainment", "health",
    "manufacturing", "news_search_and_messaging", "others", "social_finance_analytics_advertising",
]


def _companies(spark, d):
    return read_table(spark, d, "companies")


def _investments(spark, d):
    return read_table(spark, d, "investments")


def _mapping(spark, d):
    return read_table(spark, d, "category_mapping")


def _master(spark: SparkSession, d: str, options: AnalysisOptions = DEFAULT) -> DataFrame:
    c, i, m = read_inputs(spark, d)
    return stages.build_master(c, i, m, options)


def _master_base(spark: SparkSession, d: str, options: AnalysisOptions = DEFAULT) -> DataFrame:
    return stages.master_base(_investments(spark, d), _companies(spark, d), options)


def _cube(spark: SparkSession, d: str, options: AnalysisOptions = DEFAULT) -> DataFrame:
    c, i, m = read_inputs(spark, d)
    return flagship.funding_cube_from_inputs(c, i, m, options)


def _chosen(spark: SparkSession, d: str) -> DataFrame:
    return stages.chosen_type(flagship.type_averages(_cube(spark, d)))


def _chosen_rounds(spark: SparkSession, d: str) -> DataFrame:
    m = _master(spark, d)
    return stages.chosen_rounds(m, _chosen(spark, d))


def _focus_rounds(spark: SparkSession, d: str) -> DataFrame:
    # The focus (type, country) pairs carry the chosen type too, so one cube
    # and one bounded semi join give the chosen rounds in the focus countries.
    focus = flagship.focus_pairs_from_cube(_cube(spark, d))
    return semi_join(_master(spark, d), focus, ["funding_round_type", "country_code"], bounded=True)


def _focus_sectors(spark: SparkSession, d: str) -> DataFrame:
    return flagship.sectors_from_cube(_cube(spark, d))


# ---------------------------------------------------------------- stages


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per normalised company key (the first in file order), country upper-cased."""
    return stages.clean_companies(_companies(spark, data_dir))


def clean_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round line with its normalised company key, lower-cased round type and parsed amount."""
    return stages.clean_investments(_investments(spark, data_dir))


def mapping_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, sector) pairs decoded from the one-hot mapping."""
    return stages.mapping_long(_mapping(spark, data_dir))


def master_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round joined to its company, with the company's primary sector."""
    return _master_base(spark, data_dir)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined round with its main sector; unmapped categories get 'others'."""
    return _master(spark, data_dir)


def funding_type_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per round type over the mapped rounds, read off the funding cube."""
    return flagship.type_averages(_cube(spark, data_dir))


def eligible_funding_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round types whose average lies between 5 and 15 million USD, both included."""
    return stages.eligible_funding_types(flagship.type_averages(_cube(spark, data_dir)))


def chosen_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the eligible type with the highest average, else 'venture'."""
    return _chosen(spark, data_dir)


def chosen_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped rounds of the chosen round type."""
    return _chosen_rounds(spark, data_dir)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine countries with the largest totals of the chosen type (NULL country left out)."""
    return flagship.top_countries_from_cube(_cube(spark, data_dir))


def focus_country_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped rounds of the chosen type in the three leading countries."""
    return _focus_rounds(spark, data_dir)


def sector_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round count and total per country and main sector in the three leading countries."""
    return _focus_sectors(spark, data_dir)


def top_sector_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leading country's sector with the largest total (ties to the smaller name)."""
    top = flagship.leading_sector_rows_from_cube(_cube(spark, data_dir))
    return top.select("country_code", "main_sector", "raised_amount_usd", "raised_amount_usd_million")


def top_company_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leading country and sector, the company of the largest single round."""
    return flagship.top_rounds_from_cube(_cube(spark, data_dir)).drop("src_order")


def top_sector_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leading country's sectors with the most rounds, all ties kept."""
    opts = DEFAULT.with_(sector_metric="count", sector_ties="all")
    return flagship.leading_sector_rows_from_cube(_cube(spark, data_dir), opts)


def top_company_rank_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single round per leading country and sector; NULL amounts never win, ties go to file order."""
    opts = DEFAULT.with_(round_ties="src_order", null_amount_rounds=False)
    return flagship.top_rounds_from_cube(_cube(spark, data_dir, opts), opts)


def investable_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship over the columnar inputs."""
    c, i, m = read_inputs(spark, data_dir)
    return flagship.investable_companies(c, i, m, DEFAULT)


def investable_companies_cte_venture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship under the one-statement rules with the round type fixed to venture."""
    c, i, m = read_inputs(spark, data_dir)
    return flagship.investable_companies(c, i, m, CTE_VENTURE)


def investable_companies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship answer for every round type at once."""
    return flagship.investable_companies_by_cube_type(_cube(spark, data_dir))


def country_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top sector and its largest-round company for every country of the chosen type."""
    return flagship.country_sector_leaders_from_cube(_cube(spark, data_dir))


def top_countries_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries raising the most of the chosen type in each main sector."""
    return flagship.top_countries_per_sector_from_cube(_cube(spark, data_dir))


def top_countries_per_round_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine leading countries of every round type, with their rank."""
    return flagship.top_countries_per_type_from_cube(_cube(spark, data_dir))


# ---------------------------------------------------------------- mapping decodings


def mapping_long_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, sector) per set flag over the nine standard sector columns, not de-duplicated."""
    return reports.mapping_long_static(_mapping(spark, data_dir), STANDARD_SECTOR_COLUMNS)


def mapping_long_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, position, sector) per set flag, labels found by column position."""
    return reports.mapping_long_positional(_mapping(spark, data_dir))


def mapping_long_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, sector) pairs under the strict rules: only '1' sets a flag, labels keep letters and digits."""
    return stages.mapping_long(_mapping(spark, data_dir), CTE_VENTURE)


def sanitize_mapping_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapping header with its safe, unique column name."""
    return reports.sanitize_mapping_headers(_mapping(spark, data_dir))


def mapping_sector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping's sector columns in header order; fails without a category column."""
    return reports.mapping_sector_columns(_mapping(spark, data_dir))


def mapping_flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping cells whose flag text is neither a recognised set nor unset value, counted."""
    return reports.mapping_flag_anomalies(_mapping(spark, data_dir))


def multi_sector_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories mapped to two or more sectors, with those sectors."""
    return reports.multi_sector_categories(stages.mapping_long(_mapping(spark, data_dir)))


# ---------------------------------------------------------------- quality reports


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    c, i, m = read_inputs(spark, data_dir)
    return reports.table_shape({"companies": c, "investments": i, "category_mapping": m})


def amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round lines whose amount text is present but not a number."""
    return reports.amount_quarantine(_investments(spark, data_dir))


def duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company keys on two or more lines, with the line kept and the countries seen."""
    return reports.duplicate_companies(_companies(spark, data_dir))


def orphan_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round lines whose company key matches no company (the rows the join drops)."""
    return reports.orphan_rounds(_investments(spark, data_dir), _companies(spark, data_dir))


def companies_without_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned companies that no round refers to."""
    return reports.companies_without_rounds(_companies(spark, data_dir), _investments(spark, data_dir))


def unmapped_primary_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary sectors of joined rounds that the mapping does not cover."""
    c, i, m = read_inputs(spark, data_dir)
    return reports.unmapped_primary_sectors_from_inputs(i, c, m)


def repeated_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round ids on two or more lines, and whether those lines are identical."""
    return reports.repeated_rounds(_investments(spark, data_dir))


# ---------------------------------------------------------------- wider analyses


def country_round_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round count, total and mean amount per country and round type."""
    return reports.country_round_type_totals_from_inputs(_investments(spark, data_dir), _companies(spark, data_dir))


def round_type_mix_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each round type's share of every country's joined rounds and amount."""
    totals = reports.country_round_type_totals_from_inputs(_investments(spark, data_dir), _companies(spark, data_dir))
    return reports.round_type_mix_per_country(totals)


def sector_analysis_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round count and total per country and main sector for the chosen type, all countries."""
    return flagship.sectors_from_cube(_cube(spark, data_dir), focus_only=False)


def sector_share_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of its country's total for the chosen type."""
    return reports.sector_share_per_country(flagship.sectors_from_cube(_cube(spark, data_dir), focus_only=False))


def largest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred largest single rounds of the chosen type, ranked."""
    return reports.largest_rounds_from_inputs(
        _investments(spark, data_dir), _companies(spark, data_dir), _chosen(spark, data_dir)
    )


def company_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round count, total and largest round per company."""
    return reports.company_funding_totals_from_inputs(_investments(spark, data_dir), _companies(spark, data_dir))


def funding_type_avg_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per round type over every cleaned line, joined or not."""
    return reports.funding_type_avg_unmapped(stages.clean_investments(_investments(spark, data_dir)))


def approx_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct funded companies per country (exact for small counts)."""
    keys = reports.funded_company_keys(_investments(spark, data_dir))
    comp = stages.clean_companies(_companies(spark, data_dir), columns=[]).select(
        F.col("permalink").alias("company_permalink"), "country_code"
    )
    return approx_distinct_per_group(keys.join(comp, "company_permalink"), ["country_code"], "company_permalink")


def approx_companies_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct funded companies per main sector (exact for small counts)."""
    keys = reports.funded_company_keys(_investments(spark, data_dir))
    dim = stages.company_dimension(_companies(spark, data_dir), _mapping(spark, data_dir), columns=[]).select(
        F.col("permalink").alias("company_permalink"), "main_sector"
    )
    return approx_distinct_per_group(keys.join(dim, "company_permalink"), ["main_sector"], "company_permalink")


def approx_round_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of round size per round type."""
    inv = stages.clean_investments(_investments(spark, data_dir))
    return approx_quantiles_per_group(inv, ["funding_round_type"], "raised_amount_usd")


def heavy_hitter_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company keys holding at least 1% of all round lines, with their line counts."""
    inv = _investments(spark, data_dir).select(
        normalize_key("company_permalink").alias("company_permalink")
    )
    return heavy_hitters(inv, "company_permalink", 0.01)


def company_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company lines that denote one firm: shared key or shared web host, transitively."""
    comp = stages.with_src_order(_companies(spark, data_dir))
    nodes = comp.select(
        "src_order",
        normalize_key("permalink").alias("key"),
        url_host("homepage_url").alias("host"),
    )
    labels = cc.connected_components(nodes, "src_order", ["key", "host"])
    sized = cc.with_component_size(labels)
    return sized.select(
        "src_order",
        F.col("component").alias("cluster_id"),
        F.col("_size").cast("bigint").alias("cluster_size"),
    )


# ---------------------------------------------------------------- funding over time


def funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venture rounds and amounts per country and funding year."""
    return history.funding_by_year(_companies(spark, data_dir), _investments(spark, data_dir))


def company_round_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's rounds in date order with the days since the round before."""
    return history.company_round_timeline(_investments(spark, data_dir))


def late_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round lines dated a year or more before their neighbours in the file."""
    return history.late_round_report(_investments(spark, data_dir))


def round_code_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the companies with a series A round that reach each later letter."""
    return history.round_code_progression(_companies(spark, data_dir), _investments(spark, data_dir))


def status_mix_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating, acquired, closed and listed companies among each country's funded ones."""
    return history.status_mix_per_country(_companies(spark, data_dir), _investments(spark, data_dir))


def sector_funding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly and trailing-year funding of each main sector, for the chosen round type."""
    return history.sector_funding_trend(*read_inputs(spark, data_dir), _chosen(spark, data_dir))


# ---------------------------------------------------------------- stored outputs


MASTER_SCHEMA = (
    "src_order bigint, company_permalink string, funding_round_permalink string, "
    "funding_round_type string, funding_round_code string, funded_at string, "
    "raised_amount_usd double, name string, homepage_url string, category_list string, "
    "status string, country_code string, state_code string, region string, city string, "
    "founded_at string, primary_sector string, main_sector string"
)


def store_master(master_df: DataFrame, path: str) -> None:
    """Write the mapped rounds as Parquet sorted by round type within files, replacing ``path``.

    Analyses of one round type (the usual case) then skip the row groups of
    others. The type stays a data column, so a blank one is kept as it is. Spark's commit protocol moves files into place only at job commit
    and a rerun overwrites the folder, so a rerun after a stop leaves one
    complete table.
    """
    master_df.sortWithinPartitions("funding_round_type").write.mode("overwrite").parquet(path)


def read_stored_master(spark: SparkSession, path: str) -> DataFrame:
    """The stored mapped rounds, columns in their usual order.

    The schema is given, so no file is opened to find it.
    """
    return spark.read.schema(MASTER_SCHEMA).parquet(path).select(*stages.MASTER_COLUMNS)


def persist_master(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the mapped rounds once and return the stored rows read back.

    Later analyses read the stored table (see :func:`read_stored_master` and
    :func:`fundlens.plans.flagship.investable_companies_from_master`) instead
    of recomputing the joins.
    """
    path = path or fresh_folder(spark, "tables", "master")
    store_master(_master(spark, data_dir), path)
    return read_stored_master(spark, path)


def investable_companies_csv_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the flagship as UTF-8 CSV with a header and return the folder read back."""
    path = path or fresh_folder(spark, "exports", "investable_companies")
    write_csv(investable_companies(spark, data_dir), path, single_file=True)
    return spark.read.csv(
        path,
        header=True,
        schema="country_code string, main_sector string, company_permalink string, "
        "raised_amount_usd_million double",
        quote='"',
        escape='"',
    )


# ---------------------------------------------------------------- learned from known companies


def exit_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's chance of being acquired or listed rather than closed; the model is stored beside."""
    return outlook.exit_outlook(*read_inputs(spark, data_dir), fresh_folder(spark, "exit_model"))


def category_sector_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sector for every category that the mapping lacks, by the categories listed beside it."""
    return outlook.category_sector_suggestions(_companies(spark, data_dir), _mapping(spark, data_dir))
