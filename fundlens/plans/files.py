"""Jobs over the raw delimited source files.

The companies file is tab-separated (comma-separated files are accepted when
the tab split yields one column), the rounds and mapping files are
comma-separated, and all three are decoded as ISO-8859-1 with a header line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.options import CTE, DATAFRAME, DEFAULT, PANDAS, VIEWS, AnalysisOptions
from fundlens.plans import flagship, stages
from fundlens.plans.sql_views import register_input_views, register_sql_pipeline, register_stage_views
from fundlens.sources.delimited import find_separator, read_csv, read_delimited, read_tsv, write_csv

RESULT_SCHEMA = (
    "country_code string, main_sector string, company_permalink string, "
    "raised_amount_usd_million double"
)

# The formulations of the flagship, each with the prefix of its views.
VARIANTS = {
    "investable_companies": ("default_", DEFAULT),
    "investable_companies_views": ("views_", VIEWS),
    "investable_companies_dataframe": ("dataframe_", DATAFRAME),
    "investable_companies_cte": ("cte_", CTE),
    "investable_companies_rounded_csv": ("rounded_", PANDAS),
}


def read_source_files(
    spark: SparkSession,
    companies_path: str,
    investments_path: str,
    mapping_path: str,
    options: AnalysisOptions = DEFAULT,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(companies, investments, mapping) as text, with the options' reading rules."""
    na = options.na_values
    if options.delimiter_fallback:
        companies = read_delimited(spark, companies_path, ("\t", ","), na_values=na)
    else:
        companies = read_tsv(spark, companies_path, na_values=na)
    investments = read_csv(spark, investments_path, na_values=na)
    mapping = read_csv(spark, mapping_path, na_values=na)
    return companies, investments, mapping


def investable_companies(
    spark: SparkSession,
    companies_path: str,
    investments_path: str,
    mapping_path: str,
    options: AnalysisOptions = DEFAULT,
) -> DataFrame:
    """The flagship answer from the three source files."""
    c, i, m = read_source_files(spark, companies_path, investments_path, mapping_path, options)
    return flagship.investable_companies(c, i, m, options)


def investable_companies_dataframe(spark, companies_path, investments_path, mapping_path) -> DataFrame:
    """Fixed venture type, no company de-duplication, four slots, amounts in USD."""
    return investable_companies(spark, companies_path, investments_path, mapping_path, DATAFRAME)


def investable_companies_cte(spark, companies_path, investments_path, mapping_path) -> DataFrame:
    """Any type may be chosen, sectors lead by round count, ties kept."""
    return investable_companies(spark, companies_path, investments_path, mapping_path, CTE)


def investable_companies_with_views(
    spark: SparkSession,
    companies_path: str,
    investments_path: str,
    mapping_path: str,
    options: AnalysisOptions,
    prefix: str,
) -> DataFrame:
    """The flagship answer, with each input file and each stage as a view named with ``prefix``.

    Other views of the session stay as they are.
    """
    c, i, m = read_source_files(spark, companies_path, investments_path, mapping_path, options)
    register_stage_views({"companies": c, "investments": i, "category_mapping": m}, prefix)
    ml = stages.mapping_long(m, options)
    mb = stages.master_base(i, c, options)
    ms = stages.master(mb, ml, options)
    avgs = stages.funding_type_avg(ms)
    chosen = stages.chosen_type(avgs, options)
    rounds = stages.chosen_rounds(ms, chosen)
    top = stages.top_countries(rounds, options)
    focus_rounds = stages.focus_country_rounds(rounds, stages.focus_countries(top, options))
    sectors = stages.sector_analysis(focus_rounds, options)
    # The answer itself comes from the funding cube (one pass, pre-aggregated);
    # the stage views give the same rows stage by stage when queried.
    result = flagship.investable_companies(c, i, m, options)
    register_stage_views(
        {
            "clean_companies": stages.clean_companies(c, options),
            "clean_investments": stages.clean_investments(i, options),
            "mapping_long": ml,
            "master_base": mb,
            "master": ms,
            "funding_type_avg": avgs,
            "eligible_funding_types": stages.eligible_funding_types(avgs),
            "chosen_type": chosen,
            "chosen_rounds": rounds,
            "top_countries": top,
            "focus_country_rounds": focus_rounds,
            "sector_analysis": sectors,
            "top_sector_per_country": stages.top_sector_per_country(sectors, options),
            "top_company_per_sector": stages.top_company_per_sector(focus_rounds, options),
            "investable_companies": result,
        },
        prefix,
    )
    return result


def investable_companies_views(
    spark: SparkSession, companies_path: str, investments_path: str, mapping_path: str, prefix: str = "views_"
) -> DataFrame:
    """The view-chain formulation: the NULL country takes one of four slots."""
    return investable_companies_with_views(spark, companies_path, investments_path, mapping_path, VIEWS, prefix)


def variant_agreement(
    spark: SparkSession, companies_path: str, investments_path: str, mapping_path: str
) -> DataFrame:
    """(country_code, company_permalink, variants, variant_count) for each company that a formulation names.

    Keys are compared without outer spaces and slashes, which one formulation
    keeps. The stages of each one stay open to SQL under its own prefix.
    """
    named = []
    for name, (prefix, options) in VARIANTS.items():
        answer = investable_companies_with_views(spark, companies_path, investments_path, mapping_path, options, prefix)
        company = F.btrim("company_permalink", F.lit(" /")).alias("company_permalink")
        named.append(answer.select("country_code", company, F.lit(name).alias("variant")))
    return (
        reduce(DataFrame.unionByName, named)
        .groupBy("country_code", "company_permalink")
        .agg(F.array_sort(F.collect_set("variant")).alias("variants"))
        .withColumn("variant_count", F.size("variants"))
    )


def investable_companies_sql(
    spark: SparkSession, companies_path: str, investments_path: str, mapping_path: str, prefix: str = ""
) -> DataFrame:
    """The flagship written entirely in SQL, every stage a view named with ``prefix``."""
    sep = find_separator(spark, companies_path)
    register_input_views(spark, companies_path, investments_path, mapping_path, companies_sep=sep, prefix=prefix)
    return register_sql_pipeline(spark, prefix)


def investable_companies_rounded_csv(
    spark: SparkSession,
    companies_path: str,
    investments_path: str,
    mapping_path: str,
    output_path: str,
) -> DataFrame:
    """The single-machine formulation rebuilt on Spark, written as UTF-8 CSV.

    Missing-value markers read as NULL, all Unicode white space is trimmed,
    the round type is fixed to venture, top-round ties go to file order and
    millions are rounded half to even at three decimals. The result (at most
    four rows) is written as one CSV file with a header, replacing earlier
    output, and returned as read back.
    """
    result = investable_companies(spark, companies_path, investments_path, mapping_path, PANDAS)
    write_csv(result, output_path, single_file=True)
    return spark.read.csv(output_path, header=True, schema=RESULT_SCHEMA, quote='"', escape='"')
