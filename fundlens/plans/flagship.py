"""The flagship answer: leading countries, their top sector and its largest round.

The plan reads the mapped rounds once. A single grouped aggregation, the
*funding cube*, reduces them to one row per (round type, country, sector)
holding the round count, the amount count and sum, and the winning round
(as a struct minimum, see :mod:`fundlens.operators.ranking`). Everything after
that (type averages, the chosen type, country ranking, leading sector and
company) runs on the cube, whose size is bounded by the number of distinct
types x countries x sectors and does not grow with the number of rounds.
Spark computes the cube with partial aggregation in every map task, so even
a company holding a third of all rounds adds one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.ranking import top_k, top_k_per_group, winner_struct
from fundlens.options import DEFAULT, AnalysisOptions
from fundlens.plans import stages

CUBE_KEYS = ["funding_round_type", "country_code", "main_sector"]


ROUND_PAYLOAD = ["company_permalink", "raised_amount_usd", "src_order"]


def _best_round(options: AnalysisOptions):
    best = winner_struct(stages.round_order(options), ROUND_PAYLOAD)
    if not options.null_amount_rounds:
        best = F.when(F.col("raised_amount_usd").isNotNull(), best)
    return best


def funding_cube(master_df: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """One row per (type, country, sector): counts, amount sum and the top round."""
    return master_df.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("investment_count"),
        F.count("raised_amount_usd").alias("amount_count"),
        F.sum("raised_amount_usd").alias("amount_sum"),
        F.min(_best_round(options)).alias("top_round"),
    )


def company_round_summary(rounds: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Cleaned rounds reduced to one row per (company key, round type).

    Partial aggregation runs in every map task before the shuffle, so a
    company holding a third of all rounds leaves each task as a handful of
    rows. Within one company every round carries the same key, so when ties
    go to the smaller company key the company's candidate is just its largest
    amount (a plain ``max``, hash-aggregated); only when ties go to file
    order does the candidate carry its ``src_order``.
    """
    amount = F.col("raised_amount_usd")
    aggs = [
        F.count(F.lit(1)).alias("investment_count"),
        F.count("raised_amount_usd").alias("amount_count"),
        F.sum("raised_amount_usd").alias("amount_sum"),
    ]
    if options.round_ties == "src_order":
        best = F.struct(
            amount.isNull().alias("_n"), (-amount).alias("_v"), F.col("src_order").alias("src_order"),
            amount.alias("raised_amount_usd"),
        )
        if not options.null_amount_rounds:
            best = F.when(amount.isNotNull(), best)
        aggs.append(F.min(best).alias("_candidate"))
    else:
        aggs.append(F.max("raised_amount_usd").alias("_top_amount"))
    summary = rounds.groupBy("company_permalink", "funding_round_type").agg(*aggs)
    if options.round_ties == "src_order":
        return summary.select(
            "company_permalink", "funding_round_type", "investment_count", "amount_count", "amount_sum",
            F.col("_candidate.raised_amount_usd").alias("_top_amount"),
            F.col("_candidate.src_order").alias("_top_src_order"),
            F.col("_candidate").isNotNull().alias("_has_candidate"),
        )
    has = F.lit(True) if options.null_amount_rounds else F.col("_top_amount").isNotNull()
    return summary.select(
        "company_permalink", "funding_round_type", "investment_count", "amount_count", "amount_sum",
        "_top_amount", F.lit(None).cast("bigint").alias("_top_src_order"), has.alias("_has_candidate"),
    )


def funding_cube_from_inputs(
    companies: DataFrame,
    investments: DataFrame,
    mapping: DataFrame,
    options: AnalysisOptions = DEFAULT,
) -> DataFrame:
    """The funding cube of ``master`` without building ``master`` row by row.

    Rounds are summarised per (company, type) first, then joined to the
    company dimension (country and sector per company), then rolled up to
    (type, country, sector). A round mapped to k sectors still counts k
    times, because its company's summary joins k dimension rows. The big
    join therefore sees at most one row per company and type on the rounds
    side, and no key can be hot. The cube's top round is the best company
    candidate, by the same order :func:`fundlens.plans.stages.round_order`
    gives rows.
    """
    summary = company_round_summary(stages.clean_investments(investments, options), options)
    dim = stages.company_dimension(companies, mapping, options, columns=[]).select(
        F.col("permalink").alias("_company_key"), "country_code", "main_sector"
    )
    joined = summary.join(dim, summary["company_permalink"] == dim["_company_key"], "inner")
    amount = F.col("_top_amount")
    if options.round_ties == "src_order":
        tie = [F.col("_top_src_order").alias("_t1"), F.col("company_permalink").alias("_t2")]
    else:
        tie = [F.col("company_permalink").alias("_t1"), F.col("_top_src_order").alias("_t2")]
    best = F.when(
        F.col("_has_candidate"),
        F.struct(
            amount.isNull().alias("_n0"), (-amount).alias("_v0"), *tie,
            F.col("company_permalink").alias("company_permalink"),
            amount.alias("raised_amount_usd"),
            F.col("_top_src_order").alias("src_order"),
        ),
    )
    return joined.groupBy(*CUBE_KEYS).agg(
        F.sum("investment_count").alias("investment_count"),
        F.sum("amount_count").alias("amount_count"),
        F.sum("amount_sum").alias("amount_sum"),
        F.min(best).alias("top_round"),
    )


def type_averages(cube: DataFrame) -> DataFrame:
    """funding_type_avg computed from the cube: sum of sums over sum of counts."""
    return (
        cube.groupBy("funding_round_type")
        .agg(
            F.try_divide(F.sum("amount_sum"), F.sum("amount_count").cast("double")).alias(
                "avg_raised_amount_usd"
            )
        )
        .withColumn("avg_raised_amount_usd_million", F.col("avg_raised_amount_usd") / 1e6)
    )


# Everything below reads the cube once, as one chain of window steps: a
# branching plan would recompute the cube for every branch. Each round type is
# ranked in a task of its own, and only rows that are still in the running for
# the chosen type leave those tasks.
_TYPE = ["funding_round_type"]


def _amount(options: AnalysisOptions):
    a = F.col("amount_sum")
    return F.coalesce(a, F.lit(options.empty_sum)) if options.empty_sum is not None else a


def chosen_rows(cube: DataFrame, options: AnalysisOptions = DEFAULT, n_countries: int | None = None) -> DataFrame:
    """Cube rows of the chosen round type (see :func:`fundlens.plans.stages.chosen_type`).

    With ``n_countries``, only those of its leading countries. Every type is cut
    to them before the types are compared. The types are compared by rank, so
    that each task passes on the rows of its best type alone.
    """
    if options.round_type is not None:
        rows = cube.where(F.col("funding_round_type") == F.lit(options.round_type))
        return rows if n_countries is None else first_countries(rows, n_countries, options)
    per_type = Window.partitionBy(*_TYPE)
    avg = F.try_divide(
        F.sum("amount_sum").over(per_type), F.sum("amount_count").over(per_type).cast("double")
    )
    eligible = F.lit(True)
    if options.band is not None:
        lo, hi = options.band
        eligible = F.coalesce((F.col("_avg") / 1e6).between(lo, hi), F.lit(False))
    # The fallback type stays in the running behind every eligible one.
    rows = (
        cube.where(F.col("funding_round_type").isNotNull())
        .withColumn("_avg", avg)
        .withColumn("_eligible", eligible)
        .where(F.col("_eligible") | (F.col("funding_round_type") == F.lit(options.fallback_type)))
    )
    if n_countries is not None:
        rows = first_countries(rows, n_countries, options)
    best_first = Window.orderBy(F.desc("_eligible"), F.desc_nulls_last("_avg"), "funding_round_type")
    return rows.withColumn("_place", F.rank().over(best_first)).where("_place = 1").drop("_avg", "_eligible", "_place")


def with_country_rank(rows: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Add ``_country_total`` and ``_country_rank`` (1 = largest) within each round type.

    The NULL country is dropped first, unless it competes for a slot.
    """
    if not options.null_country_slot:
        rows = rows.where(F.col("country_code").isNotNull())
    total = F.sum("amount_sum").over(Window.partitionBy(*_TYPE, "country_code"))
    if options.empty_sum is not None:
        total = F.coalesce(total, F.lit(options.empty_sum))
    rows = rows.withColumn("_country_total", total)
    order = Window.partitionBy(*_TYPE).orderBy(
        F.col("_country_total").desc_nulls_last(), F.col("country_code").asc_nulls_last()
    )
    return rows.withColumn("_country_rank", F.dense_rank().over(order))


def first_countries(rows: DataFrame, n: int, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Rows of the first ``n`` countries of each round type."""
    return with_country_rank(rows, options).where(F.col("_country_rank") <= n)


def focus_rows(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Rows of the chosen type's leading countries; NULL dropped after ranking."""
    return chosen_rows(cube, options, options.n_countries).where(F.col("country_code").isNotNull())


def leading_sectors(rows: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Keep each (type, country)'s leading sector rows, by amount or by count."""
    metric = _amount(options) if options.sector_metric == "amount" else F.col("investment_count")
    w = Window.partitionBy(*_TYPE, "country_code")
    if options.sector_ties == "all":
        rank = F.rank().over(w.orderBy(metric.desc_nulls_last()))
    else:
        rank = F.row_number().over(w.orderBy(metric.desc_nulls_last(), F.col("main_sector").asc_nulls_last()))
    return rows.withColumn("_sector_rank", rank).where(F.col("_sector_rank") == 1)


def _leaders_select(rows: DataFrame, options: AnalysisOptions, with_type: bool) -> DataFrame:
    won = rows.where(F.col("top_round").isNotNull())
    cols = (["funding_round_type"] if with_type else []) + ["country_code", "main_sector"]
    return won.select(
        *cols,
        F.col("top_round.company_permalink").alias("company_permalink"),
        stages.amount_output(F.col("top_round.raised_amount_usd"), options),
    )


def investable_companies_from_master(master_df: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The flagship result from the mapped rounds table."""
    return investable_companies_from_cube(funding_cube(master_df, options), options)


def investable_companies_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The flagship result from a funding cube (see :func:`funding_cube`)."""
    rows = leading_sectors(focus_rows(cube, options), options)
    return _leaders_select(rows, options, with_type=False).orderBy(
        F.col("country_code").asc_nulls_last(), F.col("main_sector").asc_nulls_last()
    )


def investable_companies(
    companies: DataFrame,
    investments: DataFrame,
    mapping: DataFrame,
    options: AnalysisOptions = DEFAULT,
) -> DataFrame:
    """For the chosen round type: the leading countries, each one's top sector,
    and the company with that sector's largest single round."""
    cube = funding_cube_from_inputs(companies, investments, mapping, options)
    return investable_companies_from_cube(cube, options)


def investable_companies_by_cube_type(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The flagship answer for every non-NULL round type at once."""
    rows = cube.where(F.col("funding_round_type").isNotNull())
    rows = first_countries(rows, options.n_countries, options).where(F.col("country_code").isNotNull())
    return _leaders_select(leading_sectors(rows, options), options, with_type=True)


def investable_companies_by_type(master_df: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The flagship answer for every round type, from the mapped rounds table."""
    return investable_companies_by_cube_type(funding_cube(master_df, options), options)


def country_sector_leaders_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Leading sector and its largest-round company for every non-NULL country of the chosen type."""
    rows = chosen_rows(cube, options).where(F.col("country_code").isNotNull())
    rows = leading_sectors(rows, options).where(F.col("top_round").isNotNull())
    return rows.select(
        "country_code",
        "main_sector",
        F.col("top_round.company_permalink").alias("company_permalink"),
        (F.col("top_round.raised_amount_usd") / 1e6).alias("raised_amount_usd_million"),
        _amount(options).alias("sector_raised_amount_usd"),
    )


def _country_totals(rows: DataFrame, options: AnalysisOptions) -> DataFrame:
    if not options.null_country_slot:
        rows = rows.where(F.col("country_code").isNotNull())
    total = F.sum("amount_sum")
    if options.empty_sum is not None:
        total = F.coalesce(total, F.lit(options.empty_sum))
    return rows.groupBy(*_TYPE, "country_code").agg(total.alias("raised_amount_usd"))


def top_countries_per_type_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """The ``n_top`` leading countries of every non-NULL round type, with their rank."""
    totals = _country_totals(cube.where(F.col("funding_round_type").isNotNull()), options)
    ranked = top_k_per_group(totals, _TYPE, stages.COUNTRY_ORDER, options.n_top)
    return ranked.select(
        "funding_round_type",
        "country_code",
        F.col("rank").cast("int").alias("rank"),
        "raised_amount_usd",
        (F.col("raised_amount_usd") / 1e6).alias("raised_amount_usd_million"),
    )


# ---------------------------------------------------------------- stages read off the cube


def top_countries_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """top_countries: the ``n_top`` largest country totals of the chosen type."""
    leading = chosen_rows(cube, options, options.n_top)
    top = top_k(_country_totals(leading, options), stages.COUNTRY_ORDER, options.n_top)
    return top.select(
        "country_code", "raised_amount_usd", (F.col("raised_amount_usd") / 1e6).alias("raised_amount_usd_million")
    )


def focus_pairs_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """(chosen type, country) of the leading ``n_countries`` countries (at most that many rows)."""
    return focus_rows(cube, options).select("funding_round_type", "country_code").distinct()


def _sector_columns(rows: DataFrame, options: AnalysisOptions) -> DataFrame:
    return rows.select(
        "country_code",
        "main_sector",
        "investment_count",
        _amount(options).alias("raised_amount_usd"),
        (_amount(options) / 1e6).alias("raised_amount_usd_million"),
    )


def sectors_from_cube(cube: DataFrame, focus_only: bool = True, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """sector_analysis rows of the chosen type, in the focus countries or in all."""
    rows = focus_rows(cube, options) if focus_only else chosen_rows(cube, options)
    return _sector_columns(rows, options)


def leading_sector_rows_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """top_sector_per_country (or, with ties kept, top_sector_by_count) rows."""
    rows = leading_sectors(focus_rows(cube, options), options)
    return _sector_columns(rows, options)


def top_rounds_from_cube(cube: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """top_company_per_sector rows of the chosen type in the focus countries."""
    rows = focus_rows(cube, options).where(F.col("top_round").isNotNull())
    return rows.select(
        "country_code",
        "main_sector",
        F.col("top_round.company_permalink").alias("company_permalink"),
        F.col("top_round.raised_amount_usd").alias("raised_amount_usd"),
        F.col("top_round.src_order").alias("src_order"),
    )


def top_countries_per_sector_from_cube(cube: DataFrame, k: int = 3, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """For the chosen round type, the ``k`` countries that raised the most in each main sector.

    Ranked by the sector total (NULL totals last, ties by country code);
    NULL countries are left out.
    """
    rows = chosen_rows(cube, options).where(F.col("country_code").isNotNull())
    rows = _sector_columns(rows, options)
    ranked = top_k_per_group(rows, ["main_sector"], stages.COUNTRY_ORDER, k)
    return ranked.select(
        "main_sector",
        F.col("rank").cast("int").alias("rank"),
        "country_code",
        "investment_count",
        "raised_amount_usd",
        "raised_amount_usd_million",
    )
