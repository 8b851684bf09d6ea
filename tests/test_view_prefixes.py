"""Views of several analyses side by side, over files with either separator."""

import os

import pytest

from fundlens.plans import files
from fundlens.plans.sql_views import SQL_STAGES, register_sql_pipeline
from fundlens.sources.delimited import write_delimited
from golden import EXPECTED, frames


def source_files(spark, folder, sep):
    paths = []
    for name, df, mark in zip(("companies", "investments", "mapping"), frames(spark), (sep, ",", ",")):
        paths.append(os.path.join(folder, name))
        write_delimited(df, paths[-1], sep=mark)
    return paths


@pytest.mark.parametrize("sep", ["\t", ","])
def test_sql_form_reads_either_separator(spark, scratch_dir, sep):
    result = files.investable_companies_sql(spark, *source_files(spark, scratch_dir, sep), prefix="mine_")
    assert sorted(map(tuple, result.collect())) == sorted(EXPECTED["default"])
    assert all(spark.catalog.tableExists(f"mine_{name}") for name in SQL_STAGES)


def test_a_prefix_is_a_plain_name(spark):
    with pytest.raises(ValueError, match="prefix"):
        register_sql_pipeline(spark, "a`b")


def test_variants_side_by_side(spark, scratch_dir):
    spark.range(1).createOrReplaceTempView("top_countries")
    found = files.variant_agreement(spark, *source_files(spark, scratch_dir, "\t")).collect()
    want = {}
    presets = {"investable_companies": "default", "investable_companies_views": "views", "investable_companies_cte": "cte",
               "investable_companies_dataframe": "dataframe", "investable_companies_rounded_csv": "pandas"}
    for name, preset in presets.items():
        for country, _, company, _ in EXPECTED[preset]:
            want.setdefault((country, company.strip("/")), []).append(name)
    assert {(r.country_code, r.company_permalink): r.variants for r in found} == {k: sorted(v) for k, v in want.items()}
    assert all(r.variant_count == len(r.variants) for r in found)
    assert spark.table("top_countries").columns == ["id"]
    # A NULL country takes a place in one variant's ranking only.
    ranked = {p: [r.country_code for r in spark.table(f"{p}top_countries").collect()] for p in ("default_", "views_")}
    assert None in ranked["views_"] and None not in ranked["default_"]
    spark.catalog.dropTempView("top_countries")
