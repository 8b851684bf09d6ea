"""Boundary cases of the analysis rules, on small made-up inputs."""

import pytest

from fundlens.options import PRESETS, AnalysisOptions
from fundlens.plans import flagship, stages

COMPANY_SCHEMA = "src_order long, permalink string, category_list string, country_code string"
ROUND_SCHEMA = "src_order long, company_permalink string, funding_round_type string, raised_amount_usd string"
MAPPING_SCHEMA = "category_list string, alpha string, beta string"


def _rounds_df(spark, rounds):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rounds, ROUND_SCHEMA)
    return df.withColumn("funding_round_permalink", F.concat(F.lit("/round/"), F.col("src_order").cast("string")))


def _run(spark, companies, rounds, mapping=None, preset="default"):
    c = spark.createDataFrame(companies, COMPANY_SCHEMA)
    i = _rounds_df(spark, rounds)
    m = spark.createDataFrame(mapping or [("a", "1", "0"), ("b", "0", "1")], MAPPING_SCHEMA)
    return [tuple(r) for r in flagship.investable_companies(c, i, m, PRESETS[preset]).collect()]


def _chosen(spark, companies, rounds):
    c = spark.createDataFrame(companies, COMPANY_SCHEMA)
    i = _rounds_df(spark, rounds)
    m = spark.createDataFrame([("a", "1", "0")], MAPPING_SCHEMA)
    cube = flagship.funding_cube_from_inputs(c, i, m)
    return stages.chosen_type(flagship.type_averages(cube)).collect()[0][0]


def test_band_limits_are_inclusive(spark):
    comps = [(1, "x", "a", "USA")]
    assert _chosen(spark, comps, [(1, "x", "seed", "5000000"), (2, "x", "venture", "4000000")]) == "seed"
    assert _chosen(spark, comps, [(1, "x", "debt", "15000000"), (2, "x", "seed", "5000000")]) == "debt"
    assert _chosen(spark, comps, [(1, "x", "debt", "15000001")]) == "venture"


def test_no_eligible_type_or_no_rows_falls_back(spark):
    comps = [(1, "x", "a", "USA")]
    assert _chosen(spark, comps, [(1, "x", "seed", "100")]) == "venture"
    assert _chosen(spark, comps, [(1, "missing", "seed", "7000000")]) == "venture"


def test_equal_averages_choose_the_smaller_name(spark):
    comps = [(1, "x", "a", "USA")]
    assert _chosen(spark, comps, [(1, "x", "seed", "7000000"), (2, "x", "angel", "7000000")]) == "angel"


def test_rounds_are_not_summed_per_company(spark):
    comps = [(1, "a1", "a", "USA"), (2, "b1", "a", "USA")]
    rounds = [(1, "a1", "venture", "6000000"), (2, "a1", "venture", "6000000"), (3, "b1", "venture", "10000000")]
    assert _run(spark, comps, rounds) == [("USA", "alpha", "b1", 10.0)]


def test_sector_tie_goes_to_smaller_name_and_cte_keeps_both(spark):
    comps = [(1, "a1", "a", "USA"), (2, "b1", "b", "USA")]
    rounds = [(1, "a1", "venture", "7000000"), (2, "b1", "venture", "7000000")]
    assert _run(spark, comps, rounds) == [("USA", "alpha", "a1", 7.0)]
    got = _run(spark, comps, rounds, preset="cte_venture")
    assert sorted(got) == [("USA", "alpha", "a1", 7.0), ("USA", "beta", "b1", 7.0)]


def test_all_null_group_keeps_a_row_except_in_pandas(spark):
    comps = [(1, "a1", "a", "USA"), (2, "b1", "b", "GBR"), (3, "c1", "b", "GBR")]
    rounds = [(1, "a1", "venture", None), (2, "b1", "venture", "8000000"), (3, "c1", "venture", "x")]
    got = _run(spark, comps, rounds)
    assert ("USA", "alpha", "a1", None) in got
    assert ("GBR", "beta", "b1", 8.0) in got
    assert all(r[0] != "USA" for r in _run(spark, comps, rounds, preset="pandas"))


def test_three_countries_by_default_four_slots_with_null(spark):
    comps = [(i, f"c{i}", "a", cc) for i, cc in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE", None], start=1)]
    rounds = [(i, f"c{i}", "venture", str(amount)) for i, amount in enumerate([50, 40, 30, 20, 10, 45], start=1)]
    rounds = [(s, k, t, str(int(a) * 1_000_000)) for s, k, t, a in rounds]
    assert [r[0] for r in _run(spark, comps, rounds)] == ["AAA", "BBB", "CCC"]
    # the NULL country takes the second of four slots and then drops out
    assert [r[0] for r in _run(spark, comps, rounds, preset="views")] == ["AAA", "BBB", "CCC"]
    rounds_small_null = [(6, "c6", "venture", "1000000")] + rounds[:5]
    assert [r[0] for r in _run(spark, comps, rounds_small_null, preset="views")] == ["AAA", "BBB", "CCC", "DDD"]


def test_multi_sector_category_counts_in_both(spark):
    comps = [(1, "a1", "a", "USA")]
    rounds = [(1, "a1", "venture", "9000000")]
    mapping = [("a", "1", "1")]
    c = spark.createDataFrame(comps, COMPANY_SCHEMA)
    i = _rounds_df(spark, rounds)
    m = spark.createDataFrame(mapping, MAPPING_SCHEMA)
    master = stages.build_master(c, i, m)
    assert sorted(r["main_sector"] for r in master.collect()) == ["alpha", "beta"]


def test_country_codes_compare_exactly_after_upper_casing(spark):
    comps = [(1, "a1", "a", "usa"), (2, "b1", "a", "USA "), (3, "c1", "a", "USA")]
    rounds = [(1, "a1", "venture", "9000000"), (2, "b1", "venture", "8000000"), (3, "c1", "venture", "7000000")]
    got = [r[0] for r in _run(spark, comps, rounds)]
    assert got == ["USA", "USA "]
    assert len(got) == 2 and got.count("USA") == 1


@pytest.mark.parametrize("text,expected", [("1", True), ("1.0", True), ("true", True), ("True", True), ("TRUE", False), (" 1", False), ("0", False), (None, False)])
def test_flag_tokens(spark, text, expected):
    m = spark.createDataFrame([("a", text, "0")], MAPPING_SCHEMA)
    pairs = stages.mapping_long(m).collect()
    assert (len(pairs) == 1) == expected


def test_bad_amounts_end_the_job_on_request(spark):
    strict = AnalysisOptions(bad_amounts="fail")
    clean = lambda *amounts: stages.clean_investments(
        spark.createDataFrame([(a,) for a in amounts], "raised_amount_usd string"), strict
    )
    assert [r.raised_amount_usd for r in clean(" 5 ", None, "1E3").collect()] == [5.0, None, 1000.0]
    with pytest.raises(Exception, match="not an amount: undisclosed"):
        clean("5", "undisclosed").collect()
