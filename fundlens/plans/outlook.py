"""Judge companies by those whose fate or sector is known.

:func:`exit_outlook` scores how likely a company is to be acquired or listed rather
than closed. :func:`category_sector_suggestions` proposes a sector for categories
that the mapping lacks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import parse_date
from fundlens.operators.joins import lookup_with_default
from fundlens.plans import stages
from fundlens.sources.tables import stored

EXITED, FAILED, OPEN = ("acquired", "ipo"), "closed", "operating"
FEATURES = [
    "country_code", "main_sector", "founding_year", "last_round_type", "last_series",
    "rounds", "amount", "undisclosed", "years_funded",
]
LEAST_SCORE = 1e-4


# ---------------------------------------------------------------- exits


def exit_features(companies: DataFrame, investments: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per company with its ``status``, ``exited`` (1, 0 or NULL while open) and what a score draws on.

    Rounds are summed up per company before they are joined, so a company with many costs no more than any other.
    """
    when = parse_date("funded_at")
    last = F.max(F.struct(when.alias("on"), "src_order", "funding_round_type", F.upper("funding_round_code").alias("code")))
    funded = (
        stages.clean_investments(investments)
        .groupBy(F.col("company_permalink").alias("permalink"))
        .agg(
            F.log1p(F.count(F.lit(1))).alias("rounds"),
            F.log1p(F.sum(F.greatest("raised_amount_usd", F.lit(0.0)))).alias("amount"),
            F.avg(F.col("raised_amount_usd").isNull().cast("double")).alias("undisclosed"),
            (F.date_diff(F.max(when), F.min(when)) / 365).alias("years_funded"),
            last.alias("last"),
        )
        .select("*", F.col("last.funding_round_type").alias("last_round_type"), F.col("last.code").alias("last_series"))
        .drop("last")
    )
    status = F.lower(F.trim("status"))
    known = stages.with_primary_sector(stages.clean_companies(companies)).select(
        "permalink", F.trim("country_code").alias("country_code"), "primary_sector", status.alias("status"),
        F.regexp_extract("founded_at", r"([12][0-9]{3})", 1).alias("founding_year"),
    )
    # Of several sectors the first by name counts, so that companies stay single rows.
    sectors = stages.mapping_long(mapping).groupBy("category_list").agg(F.min("main_sector").alias("main_sector"))
    known = known.where(status.isin(*EXITED, FAILED, OPEN))
    placed = lookup_with_default(known, sectors, "primary_sector", "category_list", "main_sector", "others")
    exited = F.when(status.isin(*EXITED), 1.0).when(status == FAILED, 0.0)
    return placed.join(funded, "permalink", "left").select("permalink", "status", exited.alias("exited"), *FEATURES)


def fit_exit_model(features: DataFrame, regularization: float = 0.05) -> PipelineModel | None:
    """Logistic regression on the decided companies, or None without any.

    Countries, sectors, years and round types are hashed to a fixed number of columns, so new values need no new model.
    Columns aren't scaled to equal spread, so values that few companies have gain little weight.
    """
    decided = features.where("exited is not null")
    if decided.isEmpty():
        return None
    columns = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 12)
    chance = LogisticRegression(labelCol="exited", regParam=regularization, standardization=False)
    return Pipeline(stages=[columns, chance]).fit(decided)


def score_companies(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(permalink, status, exit_score) for each row of :func:`exit_features`; without a model all score 0.5."""
    if model is None:
        return features.select("permalink", "status", F.lit(0.5).alias("exit_score"))
    chance = vector_to_array("probability")[1]
    bounded = F.least(F.greatest(chance, F.lit(LEAST_SCORE)), F.lit(1 - LEAST_SCORE))
    return model.transform(features).select("permalink", "status", bounded.alias("exit_score"))


def exit_outlook(
    companies: DataFrame, investments: DataFrame, mapping: DataFrame, model_path: str, folds: int = 4
) -> DataFrame:
    """The chance that each open or decided company exits rather than closes, strictly between 0 and 1.

    A decided company is scored by a model trained on the other folds, which it isn't part of.
    Open companies are scored by a model of all decided ones, stored at
    ``model_path`` for later companies (``PipelineModel.load``, then :func:`score_companies`).
    """
    features = stored(exit_features(companies, investments, mapping))
    final = fit_exit_model(features)
    if final is not None:
        final.save(model_path)
    scores = score_companies(features.where("exited is null"), final)
    fold = F.pmod(F.xxhash64("permalink"), F.lit(folds))
    for i in range(folds):
        decided = features.where("exited is not null")
        scores = scores.unionByName(score_companies(decided.where(fold == i), fit_exit_model(decided.where(fold != i))))
    return scores


# ---------------------------------------------------------------- sectors of unmapped categories


def category_sector_suggestions(companies: DataFrame, mapping: DataFrame) -> DataFrame:
    """(category, company_count, suggested_sector, vote_count) for each category that the mapping lacks.

    A company listing such a category gives it one vote for each sector of the
    mapped categories beside it. Ties go to the sector first by name; a category
    without votes has no suggestion. Votes are counted in every task before they
    are shuffled, so popular categories don't meet in one.
    """
    parts = F.transform(F.split("category_list", r"[|,;]"), lambda c: F.lower(F.trim(c)))
    listed = stages.clean_companies(companies, columns=["category_list"]).select(
        F.col("permalink").alias("company"), F.explode(F.array_distinct(F.filter(parts, lambda c: c != ""))).alias("category")
    )
    sectors = stages.mapping_long(mapping).where("category_list is not null")
    sectors = sectors.groupBy("category_list").agg(F.collect_set("main_sector").alias("sectors"))
    # One row per company: a list has few categories, and there are few sectors.
    sides = (
        listed.join(sectors, listed["category"] == sectors["category_list"], "left")
        .groupBy("company")
        .agg(
            F.collect_list(F.when(F.col("sectors").isNull(), F.col("category"))).alias("unmapped"),
            F.array_distinct(F.flatten(F.collect_set("sectors"))).alias("votes"),
        )
    )
    # The NULL vote counts the companies of a category.
    votes = sides.select(F.explode("unmapped").alias("category"), F.concat("votes", F.array(F.lit(None).cast("string"))).alias("votes"))
    counts = votes.select("category", F.explode("votes").alias("sector")).groupBy("category", "sector").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("sector").isNotNull(), F.struct((-F.col("n")).alias("less"), "sector")))
    return (
        counts.groupBy("category")
        .agg(F.max(F.when(F.col("sector").isNull(), F.col("n"))).alias("company_count"), best.alias("best"))
        .select(
            "category", "company_count", F.col("best.sector").alias("suggested_sector"),
            F.coalesce(-F.col("best.less"), F.lit(0)).alias("vote_count"),
        )
    )
