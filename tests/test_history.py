"""Analyses over time against rows worked out by hand and brute force; all inputs are made up for the tests."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fundlens.functions.text import parse_date
from fundlens.operators.sequence import number_rows, overlapping_blocks
from fundlens.plans import history, jobs, stages

COMPANIES = [
    ("/org/ada", "Apps", " Operating ", "USA"),
    ("/org/bix", "Health", "closed", "usa"),
    ("/org/cor", None, None, None),
    ("/org/dun", "Apps", "ipo", "USA"),
]
ROUNDS = [
    ("/org/ada", "/r/1", "venture", "A", "2001-02-03", "10"),
    ("/ORG/ADA/", "/r/2", "venture", " b", "03-02-2001", None),
    ("/org/ada", "/r/1", "venture", "A", "2001-02-03", "10"),
    ("/org/ada", "/r/3", "venture", "D", "2002-05-01", "30"),
    ("/org/bix", "/r/4", "venture", "A", "2001-11-30", "5"),
    ("/org/bix", "/r/5", "venture", None, "0000-00-00", "7"),
    ("/org/cor", "/r/6", "venture", "B", None, "8"),
    ("/org/nil", "/r/7", "venture", "A", "2001-01-01", "9"),
    ("/org/bix", "/r/8", "seed", "X", "2001-12-02", "1"),
]


@pytest.fixture()
def tables(spark):
    texts = lambda names: ", ".join(f"{c} string" for c in names)
    blank = [c for c in stages.COMPANY_COLUMNS if c not in ("permalink", "category_list", "status", "country_code")]
    companies = spark.createDataFrame(COMPANIES, texts(["permalink", "category_list", "status", "country_code"]))
    companies = companies.coalesce(1).withColumns({c: F.lit(None).cast("string") for c in blank if c != "src_order"})
    rounds = spark.createDataFrame(
        [(i, k, r, t, c, d, a) for i, (k, r, t, c, d, a) in enumerate(ROUNDS)],
        "src_order long, " + texts(stages.INVESTMENT_COLUMNS[1:]),
    )
    mapping = spark.createDataFrame([("apps", "1", "0"), ("health", "0", "1")], texts(["category_list", "media", "care"]))
    return companies, rounds, mapping


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dates_in_both_forms(spark):
    texts = {
        " 2020-02-29 ": date(2020, 2, 29), "29-02-2020": date(2020, 2, 29), "2021-02-29": None,
        "0000-01-01": None, "0001-01-01": date(1, 1, 1), "2020-1-1": None, "2020-01-01\n": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date("t"))
    assert {r[0]: r[1] for r in df.collect()} == texts


def test_funding_by_year(tables):
    companies, rounds, _ = tables
    assert rows(history.funding_by_year(companies, rounds)) == sorted(
        [("USA", 2001, 4, 25.0), ("USA", 2002, 1, 30.0), ("USA", None, 1, 7.0), (None, None, 1, 8.0)], key=str
    )


def test_round_timeline(tables):
    found = history.company_round_timeline(tables[1])
    found = found.select("company_permalink", "funding_round_permalink", "round_number", "days_since_previous")
    assert rows(found) == [
        ("org/ada", "/r/1", 1, None), ("org/ada", "/r/2", 2, 0), ("org/ada", "/r/3", 3, 452),
        ("org/bix", "/r/4", 1, None), ("org/bix", "/r/5", None, None), ("org/bix", "/r/8", 2, 2),
        ("org/cor", "/r/6", None, None), ("org/nil", "/r/7", 1, None),
    ]


def test_series_letters(tables):
    companies, rounds, _ = tables
    found = {r[0]: r[1:] for r in rows(history.round_code_progression(companies, rounds))}
    assert found == {c: (1, 0.5) for c in "BCD"} | {c: (0, 0.0) for c in "EFGH"}
    none = history.round_code_progression(companies, rounds.limit(0))
    assert rows(none) == [(c, 0, None) for c in "BCDEFGH"]


def test_status_mix(tables):
    companies, rounds, _ = tables
    assert rows(history.status_mix_per_country(companies, rounds)) == sorted(
        [("USA", "operating", 1, 0.5), ("USA", "closed", 1, 0.5), (None, None, 1, 1.0)], key=str
    )


def test_sector_trend(spark, tables):
    chosen = spark.createDataFrame([("venture",)], "funding_round_type string")
    found = history.sector_funding_trend(*tables, chosen)
    assert found.columns == [
        "main_sector", "quarter_start", "round_count", "raised_amount_usd", "trailing_year_usd", "ratio_to_year_before",
    ]
    assert sorted(map(tuple, found.collect())) == [
        ("care", date(2001, 10, 1), 1, 5.0, 5.0, None),
        ("care", date(2002, 1, 1), 0, 0.0, 5.0, None),
        ("care", date(2002, 4, 1), 0, 0.0, 5.0, None),
        ("media", date(2001, 1, 1), 3, 20.0, 20.0, None),
        ("media", date(2001, 4, 1), 0, 0.0, 20.0, None),
        ("media", date(2001, 7, 1), 0, 0.0, 20.0, None),
        ("media", date(2001, 10, 1), 0, 0.0, 20.0, None),
        ("media", date(2002, 1, 1), 0, 0.0, 0.0, 0.0),
        ("media", date(2002, 4, 1), 1, 30.0, 30.0, 1.5),
    ]


def test_late_lines_match_brute_force(spark):
    draw = random.Random(5)
    days = [date(2000, 1, 1) + timedelta(i * 9 - (draw.random() < 0.1) * draw.randint(300, 900)) for i in range(400)]
    lines = [(i * 3, f"/r/{i}", str(d) if i % 7 else None) for i, d in enumerate(days)]
    dated = [(s, r, date.fromisoformat(d)) for s, r, d in lines if d]
    expected = []
    for i, (s, r, d) in enumerate(dated):
        around = sorted(x[2] for x in dated[max(i - 5, 0) : i] + dated[i + 1 : i + 6])
        middle = around[(len(around) - 1) // 2]
        if (middle - d).days >= 365:
            expected.append((s, r, d, middle, (middle - d).days))
    assert expected
    df = spark.createDataFrame(lines, "src_order long, funding_round_permalink string, funded_at string")
    assert sorted(rows(history.late_round_report(df))) == sorted(expected)
    assert rows(history.late_round_report(df.limit(1))) == rows(history.late_round_report(df.limit(0))) == []


def test_positions_and_neighbours_across_pieces(spark):
    # One group holds most rows, so it spans several pieces and blocks.
    df = spark.range(5000).selectExpr("if(id % 10 = 0, id % 70, null) as g", "(id * 7919) % 5000 as v")
    numbered = number_rows(df.repartition(8), ["g"], ["v"])
    groups = {}
    for g, v in df.collect():
        groups.setdefault(g, []).append(v)
    expected = {(g, v, i + 1) for g, vs in groups.items() for i, v in enumerate(sorted(vs))}
    assert {tuple(r) for r in numbered.select("g", "v", "_position").collect()} == expected
    blocks = overlapping_blocks(numbered, 2, size=100)
    assert blocks.where("_own").count() == 5000
    assert blocks.where("g is null and _block = 3").count() == 104


def test_jobs_keep_their_laws(spark, sf001):
    yearly = jobs.funding_by_year(spark, sf001).groupBy("country_code").agg(F.sum("round_count"))
    totals = jobs.country_round_type_totals(spark, sf001).where("funding_round_type = 'venture'")
    assert rows(yearly) == rows(totals.select("country_code", "round_count"))
    ids = jobs.company_round_timeline(spark, sf001).select("funding_round_permalink")
    assert ids.count() == ids.distinct().count() > 0
