"""Each stage of the corpus pipeline on small corpora with odd rows, and all of them in a row."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

DRAW = np.random.default_rng(12)
WORDS = ["".join(DRAW.choice(list("abcdefgh"), 5)) for _ in range(2000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string, shard int, copy int"


def prose(n):
    return " ".join(DRAW.choice(WORDS, n))


def table(spark, texts, sources=("a", "b")):
    """Documents with further columns whose names the operators use for their own."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), f"t{i}", i, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def folder(spark, scratch_dir):
    """A folder with documents, of which every seventh is toxic, and labels for most of them."""
    texts = [prose(60) + " vile nasty awful" * (i % 7 == 0) for i in range(400)]
    table(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    return scratch_dir


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = spark.createDataFrame([(None, "kept", *[None] * 6), (900, None, *[None] * 6)], SCHEMA)
    kept = pipeline.remove_toxic(spark, docs.unionByName(odd), folder)
    assert kept.columns == docs.columns
    assert rows_of(kept) == rows_of(docs.where("doc_id % 7 <> 0").unionByName(odd))


def test_one_of_each_group_of_near_duplicates_stays(spark):
    first, other = prose(300), prose(300)
    docs = table(spark, [first, other, first, first + " tail", None])
    odd = spark.createDataFrame([(None, first, *[None] * 6)] * 2, SCHEMA)
    kept = pipeline.remove_near_duplicates(spark, docs.unionByName(docs).unionByName(odd), "")
    assert rows_of(kept) == rows_of(docs.where("doc_id in (0, 1, 4)").unionByName(odd))


def test_repeated_passages_are_cut(spark):
    passage, own = prose(60), prose(30)
    docs = table(spark, [passage, own + " " + passage, passage, "short  one", None])
    kept = pipeline.remove_repeats(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars, r.target) for r in kept.collect()} == {
        0: (passage, len(passage), "t0"), 1: (own, len(own), "t1"), 3: ("short  one", 10, "t3"), 4: (None, 0, "t4"),
    }


def test_mixing_repeats_small_sources_and_loses_nothing(spark):
    docs = table(spark, [prose(20) for _ in range(600)] + [None], sources=["large"] * 19 + ["small"])
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    found = rows_of(mixed)
    assert set(found) == set(rows_of(docs)) and max(found.values()) <= 3
    assert {n for row, n in found.items() if row[3] == "large" and row[1]} == {1}
    assert max(n for row, n in found.items() if row[3] == "small") > 1


def test_stages_take_an_empty_table(spark, folder):
    docs = table(spark, ["x"]).where("doc_id < 0")
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_all_stages_in_a_row(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {i for i in range(400) if i % 7}
    assert all(r.offset + r.length <= 4096 and len(r.ids) == 4 * r.length for r in pieces)
    places = Counter((r.sequence_id, r.offset) for r in pieces)
    assert max(places.values()) == 1
