"""A feed of delimited round files gives the same mapped rounds as the batch job."""

import os

from fundlens.plans import jobs
from fundlens.sources.delimited import write_delimited
from fundlens.streaming import rounds as streaming


def test_csv_feed_master_equals_batch(spark, sf001, scratch_dir):
    inv = spark.read.parquet(os.path.join(sf001, "investments.parquet"))
    feed = os.path.join(scratch_dir, "feed")
    # Two batches, in file order, as separate files landing in one folder.
    cut = inv.approxQuantile("src_order", [0.5], 0.0)[0]
    for i, part in enumerate((inv.where(inv.src_order <= cut), inv.where(inv.src_order > cut))):
        staged = os.path.join(scratch_dir, f"staged{i}")
        write_delimited(part, staged, sep=",", single_file=True)
        name = [f for f in os.listdir(staged) if f.startswith("part-")][0]
        os.makedirs(feed, exist_ok=True)
        os.replace(os.path.join(staged, name), os.path.join(feed, f"batch-{i}.csv"))
        os.utime(os.path.join(feed, f"batch-{i}.csv"), (1_000_000_000 + i, 1_000_000_000 + i))
    dim = streaming.store_company_dimension(
        spark.read.parquet(os.path.join(sf001, "companies.parquet")),
        spark.read.parquet(os.path.join(sf001, "category_mapping.parquet")),
        os.path.join(scratch_dir, "companies"),
    )
    out = os.path.join(scratch_dir, "out")
    streaming.start_master(
        streaming.read_round_stream(spark, feed, file_format="csv"), dim, out,
        os.path.join(scratch_dir, "checkpoint"),
    )
    got = spark.read.parquet(out)
    want = jobs.master(spark, sf001)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
