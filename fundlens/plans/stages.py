"""The stages of the funding analysis, each a function from DataFrames to a DataFrame.

companies ── clean, dedupe ──────────┐
investments ── clean ────────────────┴─ join ─ primary sector ─┐
category_mapping ── unpivot, set flags ────────────────────────┴─ lookup ─ master
master ─ averages per round type ─ band ─ chosen type ─ chosen rounds ─ top countries
chosen rounds in the leading countries ─┬─ count, total per sector ─ leading sector ─┐
                                        └─ largest round per country and sector ─────┴─ result

The caller runs the action. Only the join of rounds to companies starts a job of
its own while it is built: it looks for companies that hold many rounds.
Options (:mod:`fundlens.options`) select between the rule variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import (
    category_key,
    first_token,
    is_truthy,
    normalize_key,
    normalize_round_type,
    parse_amount,
    round_half_even,
    to_millions,
)
from fundlens.operators.joins import lookup_with_default, salted_join, semi_join
from fundlens.operators.ranking import (
    Order,
    asc,
    desc,
    first_per_key,
    top1_per_group,
    top1_with_ties,
    top_k,
)
from fundlens.operators.reshape import label_column, quote, resolve_columns, unpivot_dynamic
from fundlens.operators.sketches import hot_key_salts
from fundlens.options import DEFAULT, AnalysisOptions

COMPANY_COLUMNS = [
    "src_order", "permalink", "name", "homepage_url", "category_list", "status",
    "country_code", "state_code", "region", "city", "founded_at",
]
INVESTMENT_COLUMNS = [
    "src_order", "company_permalink", "funding_round_permalink", "funding_round_type",
    "funding_round_code", "funded_at", "raised_amount_usd",
]
CARRIED_COMPANY_COLUMNS = [
    "name", "homepage_url", "category_list", "status", "country_code", "state_code",
    "region", "city", "founded_at",
]
MASTER_BASE_COLUMNS = INVESTMENT_COLUMNS + CARRIED_COMPANY_COLUMNS + ["primary_sector"]
MASTER_COLUMNS = MASTER_BASE_COLUMNS + ["main_sector"]


def with_src_order(df: DataFrame) -> DataFrame:
    """Make ``src_order`` a bigint line position.

    A table that carries it (as text when read from a delimited file) keeps
    its values; otherwise a position is captured at the scan, before any
    shuffle, increasing in file order within each file.
    """
    if "src_order" in df.columns:
        return df.withColumn("src_order", F.col("src_order").try_cast("bigint"))
    return df.withColumn("src_order", F.monotonically_increasing_id())


def _present(df: DataFrame, cols: list[str]) -> list[Column]:
    return [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols]


# ---------------------------------------------------------------- cleaning


def clean_companies(
    companies: DataFrame, options: AnalysisOptions = DEFAULT, columns: Sequence[str] = COMPANY_COLUMNS
) -> DataFrame:
    """Normalise the key and country and keep one line per key, the first in file order.

    The key loses outer spaces (and slashes) and is lower-cased; the country is
    upper-cased but not trimmed, so ``'USA '`` stays apart from ``'USA'``.
    De-duplication is a partial aggregation on the key: duplicates collapse in
    every map task before the shuffle. It carries ``columns`` only, beside the
    key, country and line position, so that the scan reads no others.
    """
    kept = [c for c in COMPANY_COLUMNS if c in {"src_order", "permalink", "country_code", *columns}]
    df = with_src_order(companies)
    df = df.select(*_present(df, kept))
    df = df.withColumns(
        {
            "permalink": normalize_key("permalink", options.strip_slashes, options.whitespace),
            "country_code": F.upper("country_code"),
        }
    )
    if options.dedupe_companies:
        df = first_per_key(df, ["permalink"], "src_order")
    return df.select(*kept)


def clean_investments(investments: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Normalise the company key and round type and parse the amount; one row per line."""
    df = with_src_order(investments)
    df = df.select(*_present(df, INVESTMENT_COLUMNS))
    return df.withColumns(
        {
            "company_permalink": normalize_key(
                "company_permalink", options.strip_slashes, options.whitespace
            ),
            "funding_round_type": normalize_round_type("funding_round_type", options.whitespace),
            "raised_amount_usd": parse_amount("raised_amount_usd", options.bad_amounts),
        }
    ).select(*INVESTMENT_COLUMNS)


def with_primary_sector(companies: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Add ``primary_sector``: the first category, separators tried by priority."""
    return companies.withColumn(
        "primary_sector",
        first_token("category_list", options.separators, options.whitespace),
    )


# ---------------------------------------------------------------- mapping


def mapping_long(mapping: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Decode the one-hot mapping into (category_list, main_sector) pairs.

    The category column is found by name (case-insensitive, raises when
    absent); every other column is a sector flag. One row per set flag.
    """
    cat, sectors = resolve_columns(mapping, "category_list")
    wide = mapping.select(F.col(quote(cat)).alias("_cat"), *[F.col(quote(c)) for c in sectors])
    long = unpivot_dynamic(wide, "_cat", "column_name", "flag").where(
        is_truthy("flag", options.truthy)
    )
    long = long.select("_cat", label_column(F.col("column_name"), options.label_style).alias("main_sector"))
    if options.distinct_mapping == "before":
        long = long.distinct()
    out = long.select(
        category_key("_cat", options.category_key, options.whitespace).alias("category_list"),
        "main_sector",
    )
    if options.drop_null_category:
        out = out.where(F.col("category_list").isNotNull())
    if options.distinct_mapping == "after":
        out = out.distinct()
    return out


# ---------------------------------------------------------------- joins


def master_base(
    investments: DataFrame, companies: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """Each cleaned round joined to its cleaned company, with ``primary_sector``.

    An inner equi-join on the key: rounds of unknown companies drop out and a
    NULL key never matches. The primary sector is derived on the company side,
    once per company rather than once per round.
    """
    inv = clean_investments(investments, options)
    comp = with_primary_sector(clean_companies(companies, options), options)
    return join_rounds_to_companies(inv, comp, options).select(*MASTER_BASE_COLUMNS)


def join_rounds_to_companies(
    rounds: DataFrame, companies: DataFrame, options: AnalysisOptions = DEFAULT, how: str = "inner"
) -> DataFrame:
    """Join of rounds to companies (``inner`` or ``left``) on the company key, safe for hot keys.

    One company may hold a large share of all rounds. Such keys are found
    with one pass of a bounded frequent-items sketch over the key column, and
    each one with more than ``hot_key_fraction`` of the rounds has them spread
    over several join tasks (see :func:`fundlens.operators.joins.salted_join`);
    every other key joins as a plain shuffle join.
    """
    extra = [c for c in companies.columns if c not in ("src_order", "permalink")]
    dim = companies.select(F.col("permalink").alias("_company_key"), *extra)
    salts = (
        []
        if options.hot_key_fraction is None
        else hot_key_salts(
            rounds.select("company_permalink"),
            "company_permalink",
            options.hot_key_fraction,
        )
    )
    out = salted_join(
        rounds, dim, "company_permalink", "_company_key", salts,
        spread_cols=["src_order", "funding_round_permalink"], how=how,
    )
    return out.drop("_company_key")


def master(
    master_base_df: DataFrame, mapping_long_df: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """Attach ``main_sector`` through the decoded mapping; misses get the default label."""
    return lookup_with_default(
        master_base_df,
        mapping_long_df,
        "primary_sector",
        "category_list",
        "main_sector",
        options.default_sector,
        null_safe=options.match_null_category,
    ).select(*MASTER_COLUMNS)


def company_dimension(
    companies: DataFrame,
    mapping: DataFrame,
    options: AnalysisOptions = DEFAULT,
    columns: Sequence[str] = COMPANY_COLUMNS,
) -> DataFrame:
    """Cleaned companies with ``primary_sector`` and ``main_sector`` (one row per sector).

    The small mapping is joined on the company side, so the fan-out to
    several sectors happens once per company, not once per round. ``columns``
    are those of :func:`clean_companies`; the category list is always among them.
    """
    comp = with_primary_sector(clean_companies(companies, options, ["category_list", *columns]), options)
    return lookup_with_default(
        comp,
        mapping_long(mapping, options),
        "primary_sector",
        "category_list",
        "main_sector",
        options.default_sector,
        null_safe=options.match_null_category,
    )


def build_master(
    companies: DataFrame,
    investments: DataFrame,
    mapping: DataFrame,
    options: AnalysisOptions = DEFAULT,
) -> DataFrame:
    """The mapped rounds table, with the sector lookup done on the company side.

    Same rows as ``master(master_base(...), mapping_long(...))``, but the big
    table goes through a single (skew-safe) join and no second lookup.
    """
    comp = company_dimension(companies, mapping, options)
    inv = clean_investments(investments, options)
    return join_rounds_to_companies(inv, comp, options).select(*MASTER_COLUMNS)


# ---------------------------------------------------------------- round type


def funding_type_avg(master_df: DataFrame) -> DataFrame:
    """Mean round amount per round type (NULL type is its own row), USD and millions."""
    return (
        master_df.groupBy("funding_round_type")
        .agg(F.avg("raised_amount_usd").alias("avg_raised_amount_usd"))
        .withColumn("avg_raised_amount_usd_million", to_millions("avg_raised_amount_usd"))
    )


def eligible_funding_types(avgs: DataFrame, band: tuple[float, float] = (5.0, 15.0)) -> DataFrame:
    """Types whose average, in millions, lies in ``band`` (both ends included)."""
    lo, hi = band
    return avgs.where(F.col("avg_raised_amount_usd_million").between(lo, hi))


def chosen_type(avgs: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Exactly one row: the round type to analyse.

    A fixed type when the options name one; else the non-NULL type with the
    highest average (within the band, if any), ties to the smaller name, and
    the fallback type when nothing qualifies. A global aggregate always returns
    one row, so no join or driver round trip is needed.
    """
    if options.round_type is not None:
        return avgs.sparkSession.range(1).select(
            F.lit(options.round_type).alias("funding_round_type")
        )
    cand = avgs.where(F.col("funding_round_type").isNotNull())
    if options.band is not None:
        cand = eligible_funding_types(cand, options.band)
    best = F.min(
        F.struct(
            F.col("avg_raised_amount_usd").isNull().alias("_n"),
            (-F.col("avg_raised_amount_usd")).alias("_v"),
            F.col("funding_round_type").alias("t"),
        )
    )
    return cand.agg(best.alias("_b")).select(
        F.coalesce(F.col("_b.t"), F.lit(options.fallback_type)).alias("funding_round_type")
    )


def chosen_rounds(master_df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``master`` of the chosen type (a broadcast semi join on one row)."""
    return semi_join(master_df, chosen, "funding_round_type", bounded=True)


# ---------------------------------------------------------------- countries


def _sum_amount(options: AnalysisOptions, col: str = "raised_amount_usd") -> Column:
    s = F.sum(col)
    return F.coalesce(s, F.lit(options.empty_sum)) if options.empty_sum is not None else s


COUNTRY_ORDER = [desc("raised_amount_usd"), asc("country_code")]


def country_totals(rounds: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Total amount per country; the NULL country is dropped unless it competes for a slot."""
    df = rounds if options.null_country_slot else rounds.where(F.col("country_code").isNotNull())
    return df.groupBy("country_code").agg(_sum_amount(options).alias("raised_amount_usd"))


def top_countries(rounds: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The ``n_top`` countries with the largest totals, NULL totals last, ties by code."""
    top = top_k(country_totals(rounds, options), COUNTRY_ORDER, options.n_top)
    return top.withColumn("raised_amount_usd_million", to_millions("raised_amount_usd"))


def focus_countries(top: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The first ``n_countries`` of a country ranking; a NULL country never qualifies."""
    first = top_k(top, COUNTRY_ORDER, options.n_countries)
    return first.where(F.col("country_code").isNotNull()).select("country_code")


def focus_country_rounds(rounds: DataFrame, focus: DataFrame) -> DataFrame:
    """Rounds in the leading countries: a broadcast semi join on a bounded key list."""
    return semi_join(rounds, focus, "country_code", bounded=True)


# ---------------------------------------------------------------- sectors and rounds


def sector_analysis(rounds: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Round count (all rows) and total amount per country and main sector."""
    return (
        rounds.groupBy("country_code", "main_sector")
        .agg(
            F.count(F.lit(1)).alias("investment_count"),
            _sum_amount(options).alias("raised_amount_usd"),
        )
        .withColumn("raised_amount_usd_million", to_millions("raised_amount_usd"))
    )


def top_sector_per_country(sectors: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The leading sector of each country, by amount or by round count.

    With ``sector_ties='name'`` there is exactly one winner (the smaller name
    on a tie); with ``'all'`` every tied sector is kept.
    """
    metric = "raised_amount_usd" if options.sector_metric == "amount" else "investment_count"
    if options.sector_ties == "all":
        return top1_with_ties(sectors, ["country_code"], metric)
    payload = [c for c in sectors.columns if c != "country_code"]
    return top1_per_group(
        sectors, ["country_code"], [desc(metric), asc("main_sector")], payload
    ).select(*sectors.columns)


def round_order(options: AnalysisOptions = DEFAULT) -> list[Order]:
    """How the largest single round of a group is chosen."""
    tie = asc("company_permalink") if options.round_ties == "permalink" else asc("src_order")
    return [desc("raised_amount_usd"), tie, asc("src_order"), asc("company_permalink")]


def top_company_per_sector(rounds: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Company of the largest single round per country and sector; rounds are never summed."""
    where = None if options.null_amount_rounds else F.col("raised_amount_usd").isNotNull()
    return top1_per_group(
        rounds,
        ["country_code", "main_sector"],
        round_order(options),
        ["company_permalink", "raised_amount_usd", "src_order"],
        where=where,
    )


def amount_output(c: Column, options: AnalysisOptions = DEFAULT) -> Column:
    """The result's amount column: USD, or millions (rounded when ``digits`` is set)."""
    if options.unit == "usd":
        return c.alias("raised_amount_usd")
    m = to_millions(c)
    if options.digits is not None:
        m = round_half_even(m, options.digits)
    return m.alias("raised_amount_usd_million")


def combine_leaders(
    top_sectors: DataFrame, top_companies: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """Leading sector joined to its largest-round company, sorted by country and sector."""
    s = top_sectors.select("country_code", "main_sector")
    c = top_companies.select(
        "country_code", "main_sector", "company_permalink",
        F.col("raised_amount_usd").alias("_round_amount"),
    )
    out = s.join(c, ["country_code", "main_sector"], "inner")
    return out.select(
        "country_code", "main_sector", "company_permalink", amount_output(F.col("_round_amount"), options)
    ).orderBy(F.col("country_code").asc_nulls_last(), F.col("main_sector").asc_nulls_last())
