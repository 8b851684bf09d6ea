"""The SQL views and the DataFrame jobs, written apart, give the same rows stage by stage."""

import os

import pytest

from compare import assert_same_rows
from fundlens.plans import files, jobs
from fundlens.plans.sql_views import SQL_STAGES
from fundlens.sources.delimited import write_delimited

STAGES = [name for name in SQL_STAGES if hasattr(jobs, name)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, spark, tmp_path_factory):
    """A folder of tables over whose delimited copies the views are registered."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    copies = str(tmp_path_factory.mktemp("sources"))
    paths = []
    for table, sep in (("companies", "\t"), ("investments", ","), ("category_mapping", ",")):
        paths.append(os.path.join(copies, table))
        write_delimited(spark.read.parquet(os.path.join(tables, f"{table}.parquet")), paths[-1], sep=sep, single_file=True)
    files.investable_companies_sql(spark, *paths)
    return tables


@pytest.mark.parametrize("stage", STAGES)
def test_stage_view(spark, folder, stage):
    view, job = spark.table(stage), getattr(jobs, stage)(spark, folder)
    assert view.columns == job.columns
    assert_same_rows(view.collect(), job.collect())
