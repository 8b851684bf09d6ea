"""The flagship on a hand-made dataset, for every preset of rules."""

import os

import pytest

from golden import EXPECTED, frames
from fundlens.options import PRESETS
from fundlens.plans import files, flagship, stages
from fundlens.sources.delimited import write_delimited


@pytest.mark.parametrize("preset", sorted(EXPECTED))
def test_flagship_presets(spark, preset):
    c, i, m = frames(spark)
    got = [tuple(r) for r in flagship.investable_companies(c, i, m, PRESETS[preset]).collect()]
    assert got == EXPECTED[preset]


def test_stage_composition_equals_cube_plan(spark):
    c, i, m = frames(spark)
    opts = PRESETS["default"]
    ms = stages.master(stages.master_base(i, c, opts), stages.mapping_long(m, opts), opts)
    rounds = stages.chosen_rounds(ms, stages.chosen_type(stages.funding_type_avg(ms), opts))
    focus = stages.focus_country_rounds(rounds, stages.focus_countries(stages.top_countries(rounds, opts), opts))
    composed = stages.combine_leaders(
        stages.top_sector_per_country(stages.sector_analysis(focus, opts), opts),
        stages.top_company_per_sector(focus, opts),
        opts,
    )
    assert [tuple(r) for r in composed.collect()] == EXPECTED["default"]


def test_master_counts_and_choice(spark):
    c, i, m = frames(spark)
    ms = stages.build_master(c, i, m)
    assert ms.count() == 14
    avgs = {r[0]: r[1] for r in stages.funding_type_avg(ms).collect()}
    assert avgs["venture"] == pytest.approx(9_400_060.0)
    assert stages.chosen_type(stages.funding_type_avg(ms)).collect()[0][0] == "venture"
    totals = {r[0]: r[1] for r in stages.country_totals(stages.chosen_rounds(ms, stages.chosen_type(stages.funding_type_avg(ms)))).collect()}
    assert totals == {"USA": 35e6, "GBR": 14_000_600.0, "IND": 9e6, "FRA": 5e6, "DEU": 1e6}


def test_flagship_from_files_with_fallback(spark, scratch_dir):
    c, i, m = frames(spark)
    comp_csv = os.path.join(scratch_dir, "companies.csv")
    comp_tsv = os.path.join(scratch_dir, "companies.tsv")
    inv = os.path.join(scratch_dir, "investments.csv")
    mp = os.path.join(scratch_dir, "mapping.csv")
    write_delimited(c, comp_tsv, sep="\t", single_file=True)
    write_delimited(c, comp_csv, sep=",", single_file=True)
    write_delimited(i, inv, sep=",", single_file=True)
    write_delimited(m, mp, sep=",", single_file=True)
    for comp in (comp_tsv, comp_csv):
        got = [tuple(r) for r in files.investable_companies(spark, comp, inv, mp).collect()]
        assert got == EXPECTED["default"]
    got = [tuple(r) for r in files.investable_companies_sql(spark, comp_tsv, inv, mp).collect()]
    assert got == EXPECTED["default"]
    assert spark.table("chosen_type").collect()[0][0] == "venture"
    got = [tuple(r) for r in files.investable_companies_views(spark, comp_tsv, inv, mp).collect()]
    assert got == EXPECTED["views"]
    out = os.path.join(scratch_dir, "rounded")
    got = [tuple(r) for r in files.investable_companies_rounded_csv(spark, comp_tsv, inv, mp, out).collect()]
    assert got == EXPECTED["pandas"]
    # a rerun replaces the earlier output instead of appending to it
    got = [tuple(r) for r in files.investable_companies_rounded_csv(spark, comp_tsv, inv, mp, out).collect()]
    assert got == EXPECTED["pandas"]


def test_missing_category_column_fails(spark):
    c, i, m = frames(spark)
    bad = m.withColumnRenamed("category_list", "category")
    with pytest.raises(ValueError, match="category_list"):
        flagship.investable_companies(c, i, bad)
