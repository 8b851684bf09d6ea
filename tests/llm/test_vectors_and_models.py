"""Vector operators against brute force; classifiers by held-out rows; the mix by its targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm.embedding_dedup import near_duplicate_vectors
from fundlens.llm.jobs import near_duplicate_embeddings
from fundlens.llm.language_id import fit_language_model, predict_languages
from fundlens.llm.mixing import capped_targets, mix_sources, shuffled_copies
from fundlens.llm.topk_search import top_k_inner_products
from fundlens.llm.toxicity import fit_severity_model, predict_severity

RANDOM = np.random.default_rng(3)


@pytest.fixture(scope="module")
def table(spark):
    base = RANDOM.normal(size=(300, 16))
    # Neighbours lie close to the cosine of 0.9 on both sides.
    near = base[:150] + RANDOM.normal(size=(150, 16)) * np.linspace(0.05, 0.6, 150)[:, None]
    rows = [x.tolist() for x in np.concatenate([base, near, base[:5]])]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0], [2.0, 4.0]]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


def sound(x):
    return bool(x) and all(v is not None and np.isfinite(v) for v in x)


def test_near_duplicate_vectors_recall_and_precision(table):
    rows, df = table
    want = {}
    for i, a in enumerate(rows):
        links = 0
        for j, b in enumerate(rows):
            if i != j and sound(a) and sound(b) and len(a) == len(b) and any(a) and any(b):
                links += np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)
        want[i] = links
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= want[i] for i in want)
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(want.values())
    assert got[300 + 150].component_id == 0 and got[len(rows) - 1].component_id == len(rows) - 2
    assert near_duplicate_vectors(df.where("vec_id < 0")).count() == 0


def test_links_within_a_crowd_of_near_copies(spark):
    draw = np.random.default_rng(8)
    crowd = draw.normal(size=32) + draw.normal(size=(500, 32)) * 0.3
    points = np.concatenate([draw.normal(size=(1000, 32)), crowd])
    df = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    for part, least in ((df, 0), (df.where("vec_id >= 1000"), 1000)):
        got = {r.vec_id: r for r in near_duplicate_vectors(part, slice_rows=200).collect()}
        assert all(r.n_links <= want[i] for i, r in got.items())
        assert sum(r.n_links for r in got.values()) >= 0.9 * want[least:].sum()
        assert {got[i].component_id for i in range(1000, 1500) if want[i]} == {1000}


def test_vectors_of_every_length_are_linked(spark):
    base = np.random.default_rng(4).normal(size=(40, 8))
    rows = [*base.tolist(), *(base * 2 + 0.01).tolist(), [1.0] * 9]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in near_duplicate_vectors(df).collect()}
    assert all(got[i] == got[i + 40] for i in range(40))
    assert got[80] == 80


def test_one_embedding_of_each_group_is_kept(spark, scratch_dir):
    rows = [(4, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (5, None), (None, [1.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = {r.vec_id: r.kept for r in near_duplicate_embeddings(spark, scratch_dir).collect()}
    assert got == {2: True, 3: True, 4: False, 5: True, None: True}


def test_top_k_matches_brute_force(table):
    rows, df = table
    whole = {i: np.floor(np.array(x) * 1024).astype(int) for i, x in enumerate(rows) if sound(x)}
    want = {}
    for q in (i for i in whole if i % 10 == 0 or i > 455):
        scores = [(-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:10], 1)}
    got = top_k_inner_products(df, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") > 455), block_rows=64, query_rows=16)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()} == want


def test_top_k_counts_a_repeated_row_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)]
    df = spark.createDataFrame(rows + [rows[3], rows[19]], "vec_id long, embedding array<double>")
    got = top_k_inner_products(df, F.col("vec_id") == 3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(n, 20 - n) for n in range(1, 11)]


def test_top_k_broadcasts_no_queries(spark):
    df = spark.range(600).selectExpr("id AS vec_id", "array(id * 1.0D, 1.0D) AS embedding")
    got = top_k_inner_products(df, F.col("vec_id") % 10 == 0, block_rows=200)
    assert len(got.collect()) == 600
    plan = got._jdf.queryExecution().executedPlan().toString().splitlines()
    meetings = [line for line in plan if "Join" in line and "c_block" in line]
    assert meetings and all("SortMergeJoin" in line for line in meetings)


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdefg ", "bb": "hijklmn ", "cc": "abchijx "}
    rows = [(i, "".join(RANDOM.choice(list(letters[x]), 200)), x) for i, x in enumerate(sorted(letters) * 100)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 5 > 0"))
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert np.mean([got[i].lang_pred == x for i, _, x in rows if i % 5 == 0]) > 0.95
    assert [(got[i].lang_pred, got[i].score, got[i].accepted) for i in (900, 901, 902)] == [("und", 0.0, False)] * 3


def test_severity_of_held_out_texts(spark):
    plain, bad = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)], ["vile", "nasty", "awful"]
    rows = []
    for i in range(600):
        words = RANDOM.choice(plain, 40).tolist() + RANDOM.choice(bad, (i % 6 == 0) * 3).tolist()
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(700, None), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, toxic int")
    got = {r.doc_id: r for r in predict_severity(docs, fit_severity_model(docs, labels)).collect()}
    assert all(got[i].toxic == bool(t) for i, _, t in rows if i % 5 == 0)
    assert not got[700].toxic and not got[701].toxic
    assert predict_severity(docs, fit_severity_model(docs, labels.where("doc_id < 0"))).where("toxic").count() == 0


def test_toxic_words_of_every_language_count(spark):
    # Six made-up languages; each toxic word is in about one of 300 documents.
    draw = np.random.default_rng(9)
    letters = "abcdefghijkl"
    names = [f"{a}{b}{c}" for a in letters for b in letters for c in letters]
    rows = []
    for i in range(3600):
        tongue, toxic = "uvwxyz"[i % 6], i % 11 == 0
        words = [tongue + w for w in draw.choice(names[12:400], 60)] + [tongue + w for w in draw.choice(names[:12], toxic * 6)]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, toxic int")
    got = {r.doc_id: r.toxic for r in predict_severity(docs, fit_severity_model(docs, labels)).collect()}
    held_out = [(got[i], t) for i, _, t in rows if i % 5 == 0]
    assert sum(p for p, t in held_out if t) >= 0.9 * sum(t for _, t in held_out)
    assert sum(p for p, t in held_out if not t) <= 0.01 * len(held_out)


def test_mix_meets_its_targets(spark):
    assert capped_targets([10, 90, 100], [1, 1, 1]) == [30, 85, 85]
    rows = [(i, "w " * int(RANDOM.integers(1, 60)), [None, "a", "b", "c"][min(i % 9, 3)]) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, "a")], "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    size = F.coalesce(F.regexp_count("text", F.lit("w")), F.lit(0))
    sums = mixed.groupBy("source").agg(F.sum(size * F.size("shards")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 60 for r in sums.collect())
    assert mixed.where(F.size("shards") > 3).count() == 0
    assert shuffled_copies(mixed).count() == mixed.agg(F.sum(F.size("shards"))).first()[0]
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
