"""Operators checked against brute-force versions on small inputs built here."""

import csv
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundlens.functions import text
from fundlens.operators import components, reshape, sketches
from fundlens.operators.ranking import asc, desc, first_per_key, top1_per_group
from fundlens.plans import jobs, reports, stages
from fundlens.sources import delimited
from fundlens.sources.delimited import infer_column_types, read_delimited, write_delimited


def test_first_token_priority(spark):
    rows = [("a,b|c",), ("a;b",), ("|a",), (None,), (" X , y",), ("plain",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(text.first_token("c")).collect()]
    assert got == ["a,b", "a", "", None, "x", "plain"]
    got = [r[0] for r in df.select(text.first_token("c", ("|", ","))).collect()]
    assert got[1] == "a;b"


def test_keys_and_amounts(spark):
    df = spark.createDataFrame(
        [(" /Org/A/ ", "1.2E+07"), ("/x/ ", " 12 "), ("a", "1,000"), ("b", "NaN"), ("c", "-"),
         ("d", "Infinity"), ("e", ".5"), ("f", "5."), ("g", None), ("h", "$3M")],
        "k string, a string",
    )
    out = df.select(
        text.normalize_key("k").alias("k1"),
        text.normalize_key("k", strip_slashes=False).alias("k2"),
        text.normalize_key("k", whitespace="unicode").alias("k3"),
        text.parse_amount("a").alias("v"),
        text.is_unparsable_amount("a").alias("bad"),
    ).collect()
    assert out[0]["k1"] == "org/a" and out[0]["k2"] == "/org/a/"
    assert out[1]["k1"] == "x/ " and out[1]["k3"] == "x"
    assert [r["v"] for r in out] == [12e6, 12.0, None, None, None, None, 0.5, 5.0, None, None]
    assert [r["bad"] for r in out] == [False, False, True, True, True, True, False, False, False, True]


def test_truthy_and_labels(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("true",), ("True",), ("TRUE",), (" 1",), ("0",), (None,)], "f string")
    assert [r[0] for r in df.select(text.is_truthy("f")).collect()] == [True] * 4 + [False] * 4
    assert text.sector_label("news_search_and_messaging") == "news search and messaging"
    assert text.sector_label("News, Search and Messaging", "words") == "news search and messaging"
    assert text.sector_label("News, Search and Messaging", "alnum") == "newssearchandmessaging"


def test_round_half_even(spark):
    df = spark.createDataFrame([(10000500.0,), (10001500.0,), (2500.0,)], "a double")
    got = [r[0] for r in df.select(text.round_half_even(text.to_millions("a"), 3)).collect()]
    import numpy as np

    assert got == [float(np.rint(a / 1e6 * 1000) / 1000) for a in (10000500.0, 10001500.0, 2500.0)]


def test_sanitize_headers():
    names = ["category_list", "A & B", "%%", "News, Search and Messaging", "A_B", None]
    assert reshape.sanitized_names(names) == [
        "category_list", "A_B", "unnamed_col", "News_Search_and_Messaging", "A_B_2", "unnamed_col_2",
    ]


def test_unpivot_variants_agree(spark):
    # A NULL flag before a set flag must not shift the label.
    df = spark.createDataFrame(
        [("Apps", None, "1", "0"), ("Bio", "1", "true", None), (None, "0", "0", "1")],
        "category_list string, x_one string, `y, two` string, z string",
    )
    dyn = reshape.unpivot_dynamic(df, "category_list").where(F.col("flag").isin("1", "true"))
    pos = reshape.unpivot_positional(df, "category_list").where(F.col("flag").isin("1", "true"))
    static = reshape.unpivot_static(
        df, "category_list", [("x_one", "x_one"), ("y, two", "y, two"), ("z", "z")]
    ).where(F.col("flag").isin("1", "true"))
    want = sorted([("Apps", "y, two"), ("Bio", "x_one"), ("Bio", "y, two"), (None, "z")], key=str)
    for d in (dyn, pos, static):
        assert sorted([(r["category_list"], r["column_name"]) for r in d.collect()], key=str) == want
    assert sorted(r["position"] for r in pos.collect()) == [0, 1, 1, 2]


def test_mapping_sector_columns_requires_category(spark):
    df = spark.createDataFrame([("a", "1")], "cat string, s string")
    with pytest.raises(ValueError, match="category_list"):
        reports.mapping_sector_columns(df)
    ok = spark.createDataFrame([("a", "1", "0")], "` Category_List ` string, s string, t string")
    assert [tuple(r) for r in reports.mapping_sector_columns(ok).collect()] == [(0, "s"), (1, "t")]


def test_top1_per_group_is_skew_safe_and_exact(spark):
    rows = [("hot", float(i % 97), f"c{i % 13}") for i in range(5000)] + [("cold", None, "z"), ("cold", None, "a")]
    df = spark.createDataFrame(rows, "g string, amount double, who string")
    got = {r["g"]: (r["amount"], r["who"]) for r in top1_per_group(df, ["g"], [desc("amount"), asc("who")], ["amount", "who"]).collect()}
    best = max(a for g, a, _ in rows if g == "hot")
    assert got["hot"] == (best, min(w for g, a, w in rows if g == "hot" and a == best))
    assert got["cold"] == (None, "a")


def test_first_per_key_keeps_first_line(spark):
    df = spark.createDataFrame([(3, "k", "x"), (1, "k", "y"), (2, None, "n1"), (5, None, "n2")], "src_order long, key string, v string")
    got = sorted([tuple(r) for r in first_per_key(df, ["key"], "src_order").collect()], key=str)
    assert got == sorted([(1, "k", "y"), (2, None, "n1")], key=str)


def test_infer_column_types(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "NA", None, "x"), ("2", "2", "N/A", None, "3"), ("-3", "1e3", None, None, "4")],
        "a string, b string, c string, d string, e string",
    )
    got = [tuple(r) for r in infer_column_types(df, ("NA", "N/A")).collect()]
    assert got == [(0, "a", "bigint", 0), (1, "b", "double", 0), (2, "c", "string", 3), (3, "d", "string", 3), (4, "e", "string", 0)]


def test_latin1_round_trip_and_fallback(spark, scratch_dir):
    # Made-up text with accented letters, a mis-encoded pair and padding.
    rows = [("1", "Café Ünïcø", "a,b|c", " USA "), ("2", "CafÃ©", None, "GBR"), ("3", "plain", "x;y", None)]
    df = spark.createDataFrame(rows, "src_order string, name string, category_list string, country_code string")
    tsv, csv = os.path.join(scratch_dir, "c.tsv"), os.path.join(scratch_dir, "c.csv")
    write_delimited(df, tsv, sep="\t", single_file=True)
    write_delimited(df, csv, sep=",", single_file=True)
    for path in (tsv, csv):
        back = read_delimited(spark, path)
        assert back.columns == df.columns
        assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])


def test_approx_distinct_within_bounds(spark):
    rows = [("big", f"k{i}") for i in range(30000)] + [("small", f"k{i % 37}") for i in range(500)] + [(None, "a"), (None, "b")]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {r["g"]: r["approx_company_count"] for r in sketches.approx_distinct_per_group(df, ["g"], "k").collect()}
    assert got["small"] == 37.0 and got[None] == 2.0
    assert abs(got["big"] - 30000) <= 0.05 * 30000


def test_approx_quantiles_rank_error(spark):
    rows = [("t", float(v)) for v in range(1, 2001)] + [("u", 7.0), ("u", 3.0), ("u", None)]
    df = spark.createDataFrame(rows, "g string, a double")
    got = {r["g"]: r for r in sketches.approx_quantiles_per_group(df, ["g"], "a").collect()}
    for g, vals in (("t", sorted(v for k, v in rows if k == "t")), ("u", [3.0, 7.0])):
        n = len(vals)
        assert got[g]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            pos = vals.index(got[g][name]) + 1
            assert abs(pos - math.ceil(q * n)) <= 0.01 * n


def test_heavy_hitters_exact_threshold(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 12 + [("edge",)] * 10 + [(f"c{i}",) for i in range(678)]
    df = spark.createDataFrame(rows, "k string")
    got = {r["k"]: r["approx_line_count"] for r in sketches.heavy_hitters(df, "k", 0.01).collect()}
    assert got == {"hot": 300, "warm": 12, "edge": 10}


def _brute_clusters(rows):
    parent = {s: s for s, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for attr in (1, 2):
        first = {}
        for r in rows:
            v = r[attr]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(r[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[v] = r[0]
    groups = defaultdict(list)
    for s, _, _ in rows:
        groups[find(s)].append(s)
    out = {}
    for members in groups.values():
        for s in members:
            out[s] = (min(members), len(members))
    return out


def test_connected_components_chain(spark):
    # a chain that alternates between key and host links, plus loners
    rows = [(i, f"k{i // 2}", f"h{(i + 1) // 2}") for i in range(40)] + [(100, None, None), (101, "solo", None)]
    df = spark.createDataFrame(rows, "id long, key string, host string")
    labels = components.with_component_size(components.connected_components(df, "id", ["key", "host"]))
    got = {r["id"]: (r["component"], r["_size"]) for r in labels.collect()}
    assert got == _brute_clusters(rows)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(600)] + [(900, 901), (7, None), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.components_of_links(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(601)} | {900: 900, 901: 900}


def test_entity_clusters_match_brute_force(spark, sf001):
    comp = spark.read.parquet(os.path.join(sf001, "companies.parquet"))
    rows = [
        (r[0], r[1], r[2])
        for r in comp.select(
            "src_order", text.normalize_key("permalink"), text.url_host("homepage_url")
        ).collect()
    ]
    want = _brute_clusters(rows)
    got = {r[0]: (r[1], r[2]) for r in jobs.company_entity_clusters(spark, sf001).collect()}
    assert got == want


def test_url_host(spark):
    df = spark.createDataFrame(
        [(" HTTPS://www.Foo.example/path?x",), ("http://bar.example#frag",), ("baz.example",), ("",), (None,), ("www.",)],
        "u string",
    )
    assert [r[0] for r in df.select(text.url_host("u")).collect()] == [
        "foo.example", "bar.example", "baz.example", None, None, None,
    ]


def test_laws_on_odd_data(spark, odd_dir):
    inv = spark.read.parquet(os.path.join(odd_dir, "investments.parquet"))
    comp = spark.read.parquet(os.path.join(odd_dir, "companies.parquet"))
    mb = stages.master_base(inv, comp)
    assert inv.count() == mb.count() + reports.orphan_rounds(inv, comp).count()
    positional = jobs.mapping_long_positional(spark, odd_dir).select("category_list", "main_sector").distinct()
    static = jobs.mapping_long_static(spark, odd_dir).distinct()
    dynamic = jobs.mapping_long(spark, odd_dir)
    assert sorted(map(tuple, positional.collect()), key=str) == sorted(map(tuple, dynamic.collect()), key=str)
    assert sorted(map(tuple, static.collect()), key=str) == sorted(map(tuple, dynamic.collect()), key=str)
    shares = jobs.sector_share_per_country(spark, odd_dir).groupBy("country_code").agg(F.sum("share").alias("s"))
    for r in shares.collect():
        if r["s"] is not None:
            assert abs(r["s"] - 1.0) < 1e-9
    sectors = jobs.sector_analysis(spark, odd_dir).groupBy("country_code").agg(F.sum("raised_amount_usd").alias("s"))
    tops = {r["country_code"]: r["raised_amount_usd"] for r in jobs.top_countries(spark, odd_dir).collect()}
    for r in sectors.collect():
        assert r["s"] == pytest.approx(tops[r["country_code"]])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = [tuple(r) for r in jobs.investable_companies(spark, sf001).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = [tuple(r) for r in jobs.investable_companies(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    from fundlens.operators.joins import salted_join
    from fundlens.operators.sketches import hot_key_salts

    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 50}", float(i)) for i in range(3000)] + [(9999, "gone", 1.0)],
        "id long, key string, v double",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(50)], "dkey string, label string")
    salts = hot_key_salts(fact, "key", 0.05)
    assert dict(salts) == {"hot": 14}
    got = salted_join(fact, dim, "key", "dkey", salts, spread_cols=["id"], how=how)
    want = fact.join(dim, fact["key"] == dim["dkey"], how)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_approx_company_counts_against_exact(spark, sf01):
    exact = {
        r[0]: r[1]
        for r in stages.master_base(
            spark.read.parquet(os.path.join(sf01, "investments.parquet")),
            spark.read.parquet(os.path.join(sf01, "companies.parquet")),
        ).groupBy("country_code").agg(F.countDistinct("company_permalink")).collect()
    }
    got = {r[0]: r[1] for r in jobs.approx_companies_per_country(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_heavy_hitter_companies_bounds(spark, sf01):
    inv = spark.read.parquet(os.path.join(sf01, "investments.parquet"))
    keyed = inv.select(text.normalize_key("company_permalink").alias("k"))
    n = keyed.count()
    exact = {r[0]: r[1] for r in keyed.groupBy("k").count().collect()}
    got = {r[0]: r[1] for r in jobs.heavy_hitter_companies(spark, sf01).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n


def test_round_size_quantiles_rank_bounds(spark, sf01):
    inv = stages.clean_investments(spark.read.parquet(os.path.join(sf01, "investments.parquet")))
    groups = defaultdict(list)
    for t, a in inv.select("funding_round_type", "raised_amount_usd").where(F.col("raised_amount_usd").isNotNull()).collect():
        groups[t].append(a)
    got = {r["funding_round_type"]: r for r in jobs.approx_round_size_quantiles(spark, sf01).collect()}
    assert set(got) == set(groups)
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[t]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][name]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n


def test_approx_sector_counts_against_exact(spark, sf01):
    c, i, m = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("companies", "investments", "category_mapping"))
    exact = {
        r[0]: r[1]
        for r in stages.build_master(c, i, m).groupBy("main_sector").agg(F.countDistinct("company_permalink")).collect()
    }
    got = {r[0]: r[1] for r in jobs.approx_companies_per_sector(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_quoted_line_breaks_read_back(spark, scratch_dir):
    from fundlens.sources import delimited

    rows = [("a\nb", 'say "hi", you'), ("c\td", "e\r\nf")]
    for sep, read in (("\t", delimited.read_tsv), (",", delimited.read_csv), (",", delimited.read_delimited)):
        path = os.path.join(scratch_dir, f"{read.__name__}")
        with open(path, "w", encoding="latin-1", newline="") as f:
            csv.writer(f, delimiter=sep).writerows([("x", "y"), *rows])
        # A carriage return before a line feed inside quotes is dropped on reading.
        want = [tuple(v.replace("\r\n", "\n") for v in r) for r in rows]
        assert sorted(map(tuple, read(spark, path).collect())) == sorted(want)


def test_empty_keys_count_as_a_value(spark):
    from fundlens.operators.sketches import approx_distinct_per_group

    df = spark.createDataFrame([("g", ""), ("g", "a"), ("g", "b"), ("g", None)], "g string, k string")
    assert approx_distinct_per_group(df, ["g"], "k").collect()[0][1] == 3


# Files made up for the test, each with whether records and lines differ.
@pytest.mark.parametrize(
    "data, broken",
    [
        (b'a,b\n1,"x,y"\n2,"q""q"\n3,5" pipe\n4,\xe9\n', False),
        (b'a,b\r\n1,"x"\r\n2,\r\n', False),
        (b'a,b\n1,"x\ny"\n2,q\n', True),
        (b'a,b\r\n1,"x\r\ny"\r\n', True),
        (b"a,b\n1,x\ry\n2,q\n", True),
        (b"a,b\n1,x\n   \n2,q\n", True),
        (b'a,b\n1,"x"y\n2,q\n', True),
        (b"a,b\r1,x\r2,q\r", True),
    ],
)
def test_files_are_split_only_between_records(spark, scratch_dir, data, broken):
    path = os.path.join(scratch_dir, "file.csv")
    with open(path, "wb") as f:
        f.write(data)
    assert delimited.has_broken_lines(spark, path, ",") == broken
    assert delimited.read_csv(spark, path).collect() == delimited.read_csv(spark, path, multi_line=True).collect()


def test_one_large_file_is_read_by_several_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "file.csv")
    with open(path, "w") as f:
        f.write("a,b\n" + "".join(f'{i},"1,{i}"\n' for i in range(2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = delimited.read_csv(spark, path)
        assert rows.rdd.getNumPartitions() > 1
        assert {(r.a, r.b) for r in rows.collect()} == {(str(i), f"1,{i}") for i in range(2000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_with_line_breaks_are_read_back_by_several_tasks(spark, scratch_dir):
    lines = spark.range(0, 100, 1, 1).select(F.concat(F.lit("a\n"), "id").alias("x"), "id")
    path = os.path.join(scratch_dir, "lines")
    write_delimited(lines, path, max_lines=30)
    back = delimited.read_csv(spark, path)
    assert len(back.inputFiles()) == back.rdd.getNumPartitions() == 4
    assert {tuple(r) for r in back.collect()} == {(f"a\n{i}", str(i)) for i in range(100)}
    write_delimited(lines, path, single_file=True, max_lines=30)
    assert len(delimited.read_csv(spark, path).inputFiles()) == 1
