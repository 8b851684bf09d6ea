"""Scores of companies and suggested sectors, learned from companies whose fate or sector is known."""

import os
from math import log

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fundlens.plans import outlook
from golden import frames


def companies_like(spark, rows):
    """Company lines made up for the test from (permalink, category_list, status, country_code)."""
    companies, _, _ = frames(spark)
    table = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "src_order long, permalink string, category_list string, status string, country_code string",
    )
    return companies.limit(0).unionByName(table, allowMissingColumns=True)


def test_scores_follow_what_decided_companies_have_in_common(spark, scratch_dir):
    _, investments, mapping = frames(spark)
    fates = {"AAA": [" Acquired"] * 9 + ["closed"], "BBB": ["CLOSED "] * 9 + ["ipo"]}
    rows = [(f"/c/{c}{i}", "Apps", fates[c][i % 10], c) for c in fates for i in range(300)]
    rows += [("/c/open", "Apps", "operating", "AAA"), ("/c/other", "Apps", "operating", "BBB"), ("/c/none", "Apps", None, "AAA")]
    companies = companies_like(spark, rows)
    path = os.path.join(scratch_dir, "model")
    scores = {r.permalink: r for r in outlook.exit_outlook(companies, investments, mapping, path).collect()}
    assert len(scores) == 602 and "c/none" not in scores
    assert scores["c/open"].exit_score > 0.7 and scores["c/other"].exit_score < 0.3
    assert scores["c/aaa0"].status == "acquired"
    loss = [-log(r.exit_score if r.status in ("acquired", "ipo") else 1 - r.exit_score) for r in scores.values() if r.status != "operating"]
    assert sum(loss) / len(loss) < 0.5

    # The stored model scores companies that come later.
    later = companies_like(spark, [("/new/a", "Games", "operating", "AAA"), ("/new/b", None, "operating", "BBB")])
    features = outlook.exit_features(later, investments, mapping)
    found = {r.permalink: r.exit_score for r in outlook.score_companies(features, PipelineModel.load(path)).collect()}
    assert found["new/a"] > 0.7 and found["new/b"] < 0.3


@pytest.mark.parametrize("fates, low, high", [([], 0.49, 0.51), (["ipo"] * 40, 0.9, 1), (["closed"] * 40, 0, 0.1)])
def test_scores_without_two_fates(spark, scratch_dir, fates, low, high):
    _, investments, mapping = frames(spark)
    rows = [(f"/c/{i}", None, fate, None) for i, fate in enumerate(["operating", "operating", *fates])]
    table = outlook.exit_outlook(companies_like(spark, rows), investments, mapping, os.path.join(scratch_dir, "model"))
    scores = [r.exit_score for r in table.collect()]
    assert len(scores) == len(rows) and all(0 < s < 1 and low <= s <= high for s in scores)


def test_a_score_does_not_know_its_own_company(spark, scratch_dir):
    _, investments, mapping = frames(spark)
    # Each country has one company, so only a company's own fate could tell its score apart.
    rows = [(f"/c/{i}", "Apps", ("ipo", "closed")[i % 2], f"C{i}") for i in range(400)]
    table = outlook.exit_outlook(companies_like(spark, rows), investments, mapping, os.path.join(scratch_dir, "model"))
    means = {r.status: r.m for r in table.groupBy("status").agg(F.avg("exit_score").alias("m")).collect()}
    assert abs(means["ipo"] - means["closed"]) < 0.05


def test_suggested_sectors(spark):
    _, _, mapping = frames(spark)
    rows = [
        ("/a", "Apps|Drones; drones ,Biotech", None, None), ("/b", "DRONES,apps", None, None), ("/c", "Robots", None, None),
        ("/d", "Café Tools|Games|Biotech", None, None), ("/e", "cafe tools|Games", None, None), ("/f", " | ,;", None, None),
        ("/g", None, None, None), (None, "Robots|odd", None, None), ("/a/", "Robots|Apps", None, None),
    ]
    got = {tuple(r) for r in outlook.category_sector_suggestions(companies_like(spark, rows), mapping).collect()}
    assert got == {
        ("drones", 2, "news, search and messaging", 2), ("robots", 2, None, 0), ("odd", 1, None, 0),
        ("café tools", 1, "entertainment", 1), ("cafe tools", 1, "entertainment", 1),
    }
    assert outlook.category_sector_suggestions(companies_like(spark, []), mapping).count() == 0
