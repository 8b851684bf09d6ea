"""Physical-plan properties the jobs rely on for scale."""

import contextlib
import io
import re

from fundlens.plans import jobs


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_reads_each_table_once(spark, sf001):
    plan = _formatted(jobs.investable_companies(spark, sf001))
    scans = re.findall(r"Location: InMemoryFileIndex \[([^\]]+)\]", plan)
    tables = sorted(s.rsplit("/", 1)[-1] for s in scans)
    assert tables == ["category_mapping.parquet", "companies.parquet", "investments.parquet"]


def test_each_task_ranks_before_rows_are_gathered(spark, sf001):
    for name in ("investable_companies", "top_countries", "sector_analysis"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        gathered = [at for at, line in enumerate(plan.splitlines()) if "Exchange SinglePartition" in line]
        assert len(gathered) == 1, name
        assert "WindowGroupLimit" in plan.splitlines()[gathered[0] + 1] and "Partial" in plan.splitlines()[gathered[0] + 1], name


def test_flagship_prunes_round_columns(spark, sf001):
    plan = _formatted(jobs.investable_companies(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    inv = [s for s in schemas if "company_permalink" in s]
    assert inv, schemas
    # funded_at and funding_round_code are carried by master but not needed here
    assert all("funded_at" not in s and "funding_round_code" not in s for s in inv)


def test_flagship_reads_four_company_columns(spark, sf001):
    plan = _formatted(jobs.investable_companies(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    companies = [s for s in schemas if "country_code" in s]
    assert [sorted(c.split(":")[0] for c in s.split(",")) for s in companies] == [
        ["category_list", "country_code", "permalink", "src_order"]
    ]


def test_no_python_evaluation_in_batch_jobs(spark, sf001):
    for name in ("investable_companies", "master", "top_countries", "orphan_rounds", "company_funding_totals"):
        plan = _final_plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "PythonUDF" not in plan, name


def test_mapping_lookup_is_broadcast(spark, sf001):
    plan = _final_plan(jobs.master(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "LeftOuter" in plan


def test_no_cartesian_products(spark, sf001):
    for name in ("investable_companies", "heavy_hitter_companies", "chosen_type", "top_countries_per_round_type"):
        plan = _final_plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_per_company_summary_is_partially_aggregated(spark, sf001):
    plan = _formatted(jobs.investable_companies(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan and "partial_max" in plan


def test_stored_master_prunes_by_round_type(spark, sf001, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from fundlens.plans import flagship

    path = os.path.join(scratch_dir, "master")
    stored = jobs.persist_master(spark, sf001, path)
    assert stored.columns == jobs.master(spark, sf001).columns
    assert stored.count() == jobs.master(spark, sf001).count()
    venture = jobs.read_stored_master(spark, path).where(F.col("funding_round_type") == "venture")
    assert "PushedFilters: [IsNotNull(funding_round_type" in _formatted(venture)
    got = [tuple(r) for r in flagship.investable_companies_from_master(jobs.read_stored_master(spark, path)).collect()]
    assert got == [tuple(r) for r in jobs.investable_companies(spark, sf001).collect()]
