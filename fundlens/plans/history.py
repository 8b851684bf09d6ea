"""Analyses of funding over time: years, quarters, gaps between rounds, late lines.

Dates are read from text by :func:`fundlens.functions.text.parse_date`. Totals
are summed per company before companies are joined, so that a company with many
rounds adds a few rows; ordered comparisons use :mod:`fundlens.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.text import normalize_key, parse_date
from fundlens.operators.joins import semi_join
from fundlens.operators.ranking import first_per_key
from fundlens.operators.sequence import number_rows, overlapping_blocks
from fundlens.plans import stages
from fundlens.sources.tables import stored

SERIES_LETTERS = "ABCDEFGH"
NEIGHBOURS = 5


def _totals(rounds: DataFrame, *keys: str) -> DataFrame:
    return rounds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("round_count"), F.sum("raised_amount_usd").alias("raised_amount_usd")
    )


def _rolled_up(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("round_count").alias("round_count"), F.sum("raised_amount_usd").alias("raised_amount_usd")
    )


def funding_by_year(companies: DataFrame, investments: DataFrame, round_type: str = "venture") -> DataFrame:
    """Rounds and amounts per country and year; rounds without a date have a NULL year."""
    rounds = stages.clean_investments(investments).where(F.col("funding_round_type") == round_type)
    yearly = _totals(
        rounds.withColumn("funding_year", F.year(parse_date("funded_at"))), "company_permalink", "funding_year"
    )
    countries = stages.clean_companies(companies, columns=[]).select(
        F.col("permalink").alias("company_permalink"), "country_code"
    )
    return _rolled_up(yearly.join(countries, "company_permalink"), "country_code", "funding_year")


def company_round_timeline(investments: DataFrame) -> DataFrame:
    """Each round once, numbered by date within its company, with the days since the round before.

    A round without a date keeps its row but has no number and no gap.
    """
    columns = ["company_permalink", "funding_round_permalink", "funding_round_type", "raised_amount_usd", "funded_on"]
    rounds = stages.clean_investments(investments).select(
        "src_order", *columns[:-1], parse_date("funded_at").alias("funded_on")
    )
    rounds = stored(first_per_key(rounds, ["funding_round_permalink"], "src_order"))
    numbered = number_rows(
        rounds.where("funded_on is not null"), ["company_permalink"], ["funded_on", "src_order"]
    )
    by_date = Window.partitionBy("company_permalink", "_block").orderBy("_position")
    dated = (
        overlapping_blocks(numbered, 1)
        .withColumn("days_since_previous", F.date_diff("funded_on", F.lag("funded_on").over(by_date)))
        .where("_own")
        .select(*columns, F.col("_position").cast("int").alias("round_number"), "days_since_previous")
    )
    return dated.unionByName(rounds.where("funded_on is null").select(*columns), allowMissingColumns=True)


def late_round_report(investments: DataFrame, days: int = 365) -> DataFrame:
    """Lines dated ``days`` or more before the middle date of the dated lines around them.

    The five dated lines before and after a line in file order are its neighbours.
    """
    lines = stages.with_src_order(investments).select(
        "src_order", "funding_round_permalink", parse_date("funded_at").alias("funded_on")
    )
    numbered = number_rows(lines.where("funded_on is not null"), [], ["src_order"])
    in_file = Window.partitionBy("_block").orderBy("_position")
    around = F.sort_array(
        F.concat(
            F.collect_list("funded_on").over(in_file.rowsBetween(-NEIGHBOURS, -1)),
            F.collect_list("funded_on").over(in_file.rowsBetween(1, NEIGHBOURS)),
        )
    )
    return (
        overlapping_blocks(numbered, NEIGHBOURS)
        .withColumn("_around", around)
        .where("_own")
        .withColumn("neighbour_date", F.expr("get(_around, (size(_around) - 1) div 2)"))
        .withColumn("days_late", F.date_diff("neighbour_date", "funded_on"))
        .where(F.col("days_late") >= days)
        .select("src_order", "funding_round_permalink", "funded_on", "neighbour_date", "days_late")
    )


def round_code_progression(companies: DataFrame, investments: DataFrame) -> DataFrame:
    """Of the companies with a series A round, the number and share that reach each later letter."""
    letter = F.upper(F.trim("funding_round_code"))
    reached = (
        stages.clean_investments(investments)
        .select("company_permalink", letter.alias("letter"))
        .where(F.col("letter").isin(list(SERIES_LETTERS)))
        .groupBy("company_permalink")
        .agg(F.min("letter").alias("first"), F.max("letter").alias("last"))
        .where(F.col("first") == SERIES_LETTERS[0])
    )
    known = companies.select(normalize_key("permalink").alias("company_permalink"))
    counts = [
        F.struct(F.lit(c).alias("round_code"), F.count_if(F.col("last") >= c).alias("company_count"))
        for c in SERIES_LETTERS[1:]
    ]
    return (
        reached.join(known, "company_permalink", "left_semi")
        .agg(F.count(F.lit(1)).alias("base"), F.array(*counts).alias("letters"))
        .select("base", F.inline("letters"))
        .select("round_code", "company_count", F.try_divide("company_count", "base").alias("share"))
    )


def status_mix_per_country(companies: DataFrame, investments: DataFrame) -> DataFrame:
    """Funded companies per country and status, with their share of the country's funded companies."""
    funded = investments.select(normalize_key("company_permalink").alias("permalink")).distinct()
    return (
        stages.clean_companies(companies, columns=["status"])
        .join(funded, "permalink", "left_semi")
        .groupBy("country_code", F.lower(F.trim("status")).alias("status"))
        .agg(F.count(F.lit(1)).alias("company_count"))
        .withColumn(
            "share", F.col("company_count") / F.sum("company_count").over(Window.partitionBy("country_code"))
        )
    )


def sector_funding_trend(
    companies: DataFrame, investments: DataFrame, mapping: DataFrame, chosen: DataFrame
) -> DataFrame:
    """Funding of each main sector by quarter, over the trailing year and against the year before.

    ``chosen`` is the one-row table of the round type to follow. Each sector has
    a row for every quarter from its first to the last one of any sector.
    """
    rounds = semi_join(stages.clean_investments(investments), chosen, "funding_round_type", bounded=True)
    rounds = rounds.withColumn("quarter_start", F.trunc(parse_date("funded_at"), "quarter"))
    per_company = _totals(
        rounds.where("quarter_start is not null"), "company_permalink", "quarter_start"
    )
    sectors = stages.company_dimension(companies, mapping, columns=[]).select(
        F.col("permalink").alias("company_permalink"), "main_sector"
    )
    quarters = stored(_rolled_up(per_company.join(sectors, "company_permalink"), "main_sector", "quarter_start"))
    # One row per sector, so the window over all of them stays small.
    spans = quarters.groupBy("main_sector").agg(
        F.min("quarter_start").alias("first"), F.max("quarter_start").alias("last")
    )
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    series = spans.withColumn("last", last).select(
        "main_sector", F.explode(F.expr("sequence(first, last, interval 3 months)")).alias("quarter_start")
    )
    by_quarter = Window.partitionBy("main_sector").orderBy("quarter_start")
    return (
        series.join(quarters, ["main_sector", "quarter_start"], "left")
        .fillna({"round_count": 0, "raised_amount_usd": 0.0})
        .withColumn("trailing_year_usd", F.sum("raised_amount_usd").over(by_quarter.rowsBetween(-3, 0)))
        .withColumn(
            "ratio_to_year_before",
            F.try_divide("trailing_year_usd", F.lag("trailing_year_usd", 4).over(by_quarter)),
        )
    )
