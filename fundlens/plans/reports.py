"""Data-quality reports and wider analyses over the same inputs.

These answer the questions the main analysis raises: which lines the joins
silently drop or multiply, which inputs are malformed, and how funding is
spread over countries, round types, sectors and companies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.text import FALSY_TOKENS, TRUTHY_TOKENS, is_unparsable_amount, normalize_key
from fundlens.operators.joins import salted_join, semi_join
from fundlens.operators.sketches import hot_key_salts
from fundlens.operators.ranking import asc, desc, top_k
from fundlens.operators.reshape import (
    quote,
    resolve_columns,
    sanitized_names,
    unpivot_dynamic,
    unpivot_positional,
    unpivot_static,
)
from fundlens.options import DEFAULT, AnalysisOptions
from fundlens.plans import stages

# ---------------------------------------------------------------- input shape and headers


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeated rows included) and column count of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _names_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def mapping_sector_columns(mapping: DataFrame) -> DataFrame:
    """(position, column_name) of every sector column; raises when no category column exists."""
    _, sectors = resolve_columns(mapping, "category_list")
    rows = [(i, c) for i, c in enumerate(sectors)]
    return _names_frame(mapping.sparkSession, rows, "position int, column_name string")


def sanitize_mapping_headers(mapping: DataFrame) -> DataFrame:
    """(position, original_name, sanitized_name) for every column of the mapping."""
    names = mapping.columns
    rows = list(zip(range(len(names)), names, sanitized_names(names)))
    return _names_frame(
        mapping.sparkSession, rows, "position int, original_name string, sanitized_name string"
    )


# ---------------------------------------------------------------- mapping decodings


def mapping_long_static(mapping: DataFrame, sector_columns: list[str]) -> DataFrame:
    """One row per (line, set flag) over a fixed list of sector columns, by ``stack``."""
    cat, _ = resolve_columns(mapping, "category_list")
    labelled = [(c.replace("_", " ").lower(), c) for c in sector_columns]
    long = unpivot_static(mapping, cat, labelled, "main_sector", "flag")
    return long.where(F.col("flag").isin(list(TRUTHY_TOKENS))).select(
        F.lower(F.trim(F.col(quote(cat)))).alias("category_list"), "main_sector"
    )


def mapping_long_positional(mapping: DataFrame) -> DataFrame:
    """(category_list, position, main_sector) per set flag, labels found by position."""
    cat, sectors = resolve_columns(mapping, "category_list")
    long = unpivot_positional(mapping, cat, sectors)
    return long.where(F.col("flag").isin(list(TRUTHY_TOKENS))).select(
        F.lower(F.trim(F.col(quote(cat)))).alias("category_list"),
        "position",
        F.lower(F.regexp_replace("column_name", "_", " ")).alias("main_sector"),
    )


def mapping_flag_anomalies(mapping: DataFrame) -> DataFrame:
    """Flag cells whose text is neither a recognised set nor unset value, counted."""
    cat, _ = resolve_columns(mapping, "category_list")
    wide = mapping.withColumnRenamed(cat, "category_list") if cat != "category_list" else mapping
    long = unpivot_dynamic(wide, "category_list", "column_name", "flag_text")
    normal = list(TRUTHY_TOKENS) + list(FALSY_TOKENS)
    return (
        long.where(~F.coalesce(F.col("flag_text").isin(normal), F.lit(False)))
        .groupBy("category_list", "column_name", "flag_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def multi_sector_categories(mapping_long_df: DataFrame) -> DataFrame:
    """Categories mapped to two or more sectors, which count their rounds several times."""
    return (
        mapping_long_df.groupBy("category_list")
        .agg(
            F.countDistinct("main_sector").alias("sector_count"),
            F.sort_array(F.collect_set("main_sector")).alias("sectors"),
        )
        .where(F.col("sector_count") >= 2)
    )


# ---------------------------------------------------------------- line quality


def amount_quarantine(investments: DataFrame) -> DataFrame:
    """Round lines whose amount text is present but not a plain number."""
    df = stages.with_src_order(investments)
    return df.where(is_unparsable_amount("raised_amount_usd")).select(
        "src_order", "funding_round_permalink", F.col("raised_amount_usd").alias("raw_amount")
    )


def duplicate_companies(companies: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Company keys found on two or more lines, with the line kept and the country spread."""
    df = stages.with_src_order(companies).withColumn(
        "permalink", normalize_key("permalink", options.strip_slashes, options.whitespace)
    )
    return (
        df.groupBy("permalink")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("src_order").alias("kept_src_order"),
            F.countDistinct(F.upper("country_code")).alias("country_count"),
        )
        .where(F.col("line_count") >= 2)
    )


def repeated_rounds(investments: DataFrame) -> DataFrame:
    """Round ids on two or more lines; ``identical`` when those lines agree but for src_order."""
    df = stages.with_src_order(investments)
    rest = [c for c in df.columns if c not in ("src_order",)]
    return (
        df.groupBy("funding_round_permalink")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("src_order").alias("first_src_order"),
            F.countDistinct(F.struct(*[F.col(quote(c)) for c in rest])).alias("_variants"),
        )
        .where(F.col("line_count") >= 2)
        .select(
            "funding_round_permalink",
            "line_count",
            "first_src_order",
            (F.col("_variants") == 1).alias("identical"),
        )
    )


def company_keys(companies: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Distinct non-NULL company keys of every companies line."""
    return (
        companies.select(
            normalize_key("permalink", options.strip_slashes, options.whitespace).alias("_key")
        )
        .where(F.col("_key").isNotNull())
        .distinct()
    )


def orphan_rounds(
    investments: DataFrame, companies: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """Round lines whose company key matches no company: the rows the inner join drops."""
    inv = stages.clean_investments(investments, options)
    keys = company_keys(companies, options)
    salts = (
        []
        if options.hot_key_fraction is None
        else hot_key_salts(
            inv.select("company_permalink"), "company_permalink", options.hot_key_fraction
        )
    )
    out = salted_join(
        inv, keys, "company_permalink", "_key", salts,
        spread_cols=["src_order", "funding_round_permalink"], how="left_anti",
    )
    return out.select("src_order", "company_permalink", "funding_round_permalink")


def companies_without_rounds(
    companies: DataFrame, investments: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """Cleaned companies that no round refers to (a NULL key never matches)."""
    comp = stages.clean_companies(companies, options, columns=[])
    keys = (
        investments.select(
            normalize_key("company_permalink", options.strip_slashes, options.whitespace).alias("_key")
        )
        .where(F.col("_key").isNotNull())
        .distinct()
    )
    return comp.join(keys, comp["permalink"] == keys["_key"], "left_anti").select(
        "permalink", "src_order", "country_code"
    )


def unmapped_primary_sectors(master_base_df: DataFrame, mapping_long_df: DataFrame) -> DataFrame:
    """Primary sectors with no mapping entry, which therefore fall to the default label."""
    cats = mapping_long_df.select(F.col("category_list").alias("_cat")).distinct()
    un = master_base_df.join(cats, master_base_df["primary_sector"] == cats["_cat"], "left_anti")
    return un.groupBy("primary_sector").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.countDistinct("company_permalink").alias("company_count"),
    )


# ---------------------------------------------------------------- wider analyses


def country_round_type_totals(master_base_df: DataFrame) -> DataFrame:
    """Round count, total and mean amount per (country, round type), no sector fan-out."""
    return master_base_df.groupBy("country_code", "funding_round_type").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.sum("raised_amount_usd").alias("raised_amount_usd"),
        F.avg("raised_amount_usd").alias("avg_raised_amount_usd"),
    )


def sector_share_per_country(sectors_all: DataFrame) -> DataFrame:
    """Each sector's share of its country's total (NULL when undefined)."""
    df = sectors_all.where(F.col("country_code").isNotNull())
    total = F.sum("raised_amount_usd").over(Window.partitionBy("country_code"))
    share = F.when(total != 0, F.col("raised_amount_usd") / total)
    return df.select("country_code", "main_sector", "raised_amount_usd", share.alias("share"))


def largest_rounds(master_base_df: DataFrame, chosen: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest single rounds of the chosen type, each line once."""
    df = semi_join(master_base_df, chosen, "funding_round_type", bounded=True).where(
        F.col("raised_amount_usd").isNotNull()
    )
    order = [desc("raised_amount_usd"), asc("funding_round_permalink"), asc("src_order")]
    top = top_k(df, order, k)
    # The window runs on at most k rows, after the bounded top-k.
    w = Window.orderBy(
        F.col("raised_amount_usd").desc(), F.col("funding_round_permalink").asc(), F.col("src_order").asc()
    )
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "src_order",
        "company_permalink",
        "country_code",
        "funding_round_permalink",
        "raised_amount_usd",
    )


def company_funding_totals(master_base_df: DataFrame) -> DataFrame:
    """Total, round count and largest round per company, across all round types."""
    return master_base_df.groupBy("company_permalink").agg(
        F.min("country_code").alias("country_code"),
        F.count(F.lit(1)).alias("round_count"),
        F.sum("raised_amount_usd").alias("raised_amount_usd"),
        F.max("raised_amount_usd").alias("largest_round_usd"),
    )


def funding_type_avg_unmapped(clean_investments_df: DataFrame) -> DataFrame:
    """Mean amount per round type over every cleaned line, joined or not."""
    return (
        clean_investments_df.groupBy("funding_round_type")
        .agg(
            F.count(F.lit(1)).alias("round_count"),
            F.count("raised_amount_usd").alias("amount_count"),
            F.avg("raised_amount_usd").alias("avg_raised_amount_usd"),
        )
        .withColumn("avg_raised_amount_usd_million", F.col("avg_raised_amount_usd") / 1e6)
    )


# ---------------------------------------------------------------- pre-aggregated forms
#
# The analyses below are defined over master_base (every joined round), but
# they only need per-company totals. Summarising the rounds per company (and
# round type) first lets partial aggregation collapse a hot company in every
# map task, and the join to companies then sees one row per company.


def _company_rows(companies: DataFrame, options: AnalysisOptions) -> DataFrame:
    comp = stages.with_primary_sector(stages.clean_companies(companies, options, ["category_list"]), options)
    return comp.select(F.col("permalink").alias("_company_key"), "country_code", "primary_sector")


def _joined_summary(summary: DataFrame, companies: DataFrame, options: AnalysisOptions) -> DataFrame:
    comp = _company_rows(companies, options)
    return summary.join(comp, summary["company_permalink"] == comp["_company_key"], "inner").drop(
        "_company_key"
    )


def country_round_type_totals_from_inputs(
    investments: DataFrame, companies: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """country_round_type_totals without building master_base row by row."""
    inv = stages.clean_investments(investments, options)
    summary = inv.groupBy("company_permalink", "funding_round_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("raised_amount_usd").alias("n_amount"),
        F.sum("raised_amount_usd").alias("s"),
    )
    joined = _joined_summary(summary, companies, options)
    agg = joined.groupBy("country_code", "funding_round_type").agg(
        F.sum("n").alias("round_count"),
        F.sum("s").alias("raised_amount_usd"),
        F.sum("n_amount").alias("_n_amount"),
    )
    return agg.select(
        "country_code",
        "funding_round_type",
        "round_count",
        "raised_amount_usd",
        F.try_divide(F.col("raised_amount_usd"), F.col("_n_amount").cast("double")).alias(
            "avg_raised_amount_usd"
        ),
    )


def company_funding_totals_from_inputs(
    investments: DataFrame, companies: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """company_funding_totals without building master_base row by row."""
    inv = stages.clean_investments(investments, options)
    summary = inv.groupBy("company_permalink").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.sum("raised_amount_usd").alias("raised_amount_usd"),
        F.max("raised_amount_usd").alias("largest_round_usd"),
    )
    joined = _joined_summary(summary, companies, options)
    if not options.dedupe_companies:
        joined = joined.groupBy("company_permalink").agg(
            F.min("country_code").alias("country_code"),
            F.sum("round_count").alias("round_count"),
            F.sum("raised_amount_usd").alias("raised_amount_usd"),
            F.max("largest_round_usd").alias("largest_round_usd"),
        )
    return joined.select(
        "company_permalink", "country_code", "round_count", "raised_amount_usd", "largest_round_usd"
    )


def funded_company_keys(investments: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Distinct company keys that some round names (duplicates collapse map-side)."""
    return (
        investments.select(
            normalize_key("company_permalink", options.strip_slashes, options.whitespace).alias(
                "company_permalink"
            )
        )
        .where(F.col("company_permalink").isNotNull())
        .distinct()
    )


def unmapped_primary_sectors_from_inputs(
    investments: DataFrame, companies: DataFrame, mapping: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """unmapped_primary_sectors without building master_base row by row."""
    inv = stages.clean_investments(investments, options)
    summary = inv.groupBy("company_permalink").agg(F.count(F.lit(1)).alias("n"))
    joined = _joined_summary(summary, companies, options)
    cats = stages.mapping_long(mapping, options).select(F.col("category_list").alias("_cat")).distinct()
    un = joined.join(cats, joined["primary_sector"] == cats["_cat"], "left_anti")
    return un.groupBy("primary_sector").agg(
        F.sum("n").alias("round_count"),
        F.countDistinct("company_permalink").alias("company_count"),
    )


def largest_rounds_from_inputs(
    investments: DataFrame,
    companies: DataFrame,
    chosen: DataFrame,
    k: int = 100,
    options: AnalysisOptions = DEFAULT,
) -> DataFrame:
    """largest_rounds: the k largest joined rounds of the chosen type.

    A round among the k largest overall is among the k largest of its own
    company, so each company first keeps at most k candidate rounds; Spark
    applies that limit inside every map task, before the shuffle, which
    bounds what a hot company sends. Only the candidates are joined.
    """
    inv = semi_join(
        stages.clean_investments(investments, options), chosen, "funding_round_type", bounded=True
    ).where(
        F.col("raised_amount_usd").isNotNull()
    )
    order = [
        F.col("raised_amount_usd").desc(), F.col("funding_round_permalink").asc(), F.col("src_order").asc()
    ]
    per_company = inv.withColumn(
        "_r", F.row_number().over(Window.partitionBy("company_permalink").orderBy(*order))
    ).where(F.col("_r") <= k).drop("_r")
    comp = _company_rows(companies, options).drop("primary_sector")
    joined = per_company.join(comp, per_company["company_permalink"] == comp["_company_key"], "inner")
    top = joined.orderBy(*order).limit(k)
    # The window runs on at most k rows, after the bounded top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "src_order",
        "company_permalink",
        "country_code",
        "funding_round_permalink",
        "raised_amount_usd",
    )


def round_type_mix_per_country(totals: DataFrame) -> DataFrame:
    """Each round type's share of a country's rounds and amount.

    Input: country_round_type_totals (one row per country and type), so the
    window per country runs on an aggregated table. Shares are NULL when the
    country total is NULL or 0; a country's shares add up to 1.
    """
    w = Window.partitionBy("country_code")
    rounds_total = F.sum("round_count").over(w)
    amount_total = F.sum("raised_amount_usd").over(w)
    return totals.select(
        "country_code",
        "funding_round_type",
        "round_count",
        (F.col("round_count") / rounds_total).alias("round_share"),
        "raised_amount_usd",
        F.when(amount_total != 0, F.col("raised_amount_usd") / amount_total).alias("amount_share"),
    )
