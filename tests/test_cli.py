"""The command-line entry point writes the requested result as CSV."""

import glob
import os

from fundlens.__main__ import main


def test_job_to_csv(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "chosen")
    main(["job", "chosen_type", "--data-dir", sf001, "--output", out])
    lines = open(glob.glob(os.path.join(out, "part-*.csv"))[0], encoding="utf-8").read().splitlines()
    assert lines == ["funding_round_type", "venture"]


def test_array_columns_are_written_as_json(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "multi")
    main(["job", "multi_sector_categories", "--data-dir", sf001, "--output", out])
    back = spark.read.csv(out, header=True, escape='"')
    assert back.columns == ["category_list", "sector_count", "sectors"]
    assert all(r["sectors"].startswith("[") for r in back.collect())
