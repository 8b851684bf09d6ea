"""Fill-in-middle, sharding and periodic runs against brute force and exact round trips."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.llm.fill_middle import fill_in_middle, with_restored_text
from fundlens.llm.jobs import repeated_runs
from fundlens.llm.periodic_runs import find_periodic_runs, joined_words, periodic_runs, split_words
from fundlens.llm.sharding import OVERHEAD, shard_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts are made up for the test: line breaks in odd places, markers, markers cut in two, letters of several bytes.
TEXTS = [
    "one\ntwo\nthree\nfour", "\n\n\n", "a", "", None, "no break <P> here\nx", "ends with <", "P> begins\nand < ends\n", "<S", "><M\n>",
    "é\nßß\n\n日本語\n", "x\r\ny\rz\n", "tail\n", "x " * 700_000 + "\nlast", "same\nrow", "same\nrow",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "taken") for i, t in enumerate(TEXTS)] + [(None, "no\nid", None, None), (14, TEXTS[14], "s", "taken")]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)


def rearranged(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, _, kind = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    cuts = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    a, b, c = ("".join(lines[s]) for s in (slice(cuts[0]), slice(*cuts), slice(cuts[1], None)))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if kind % 100 < 50:
        return len(lines), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(lines), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_fill_in_middle_and_back(docs):
    rows = with_restored_text(fill_in_middle(docs)).collect()
    want = [(i, *rearranged(i, t or ""), t or "") for i, t in [*enumerate(TEXTS), (None, "no\nid"), (14, TEXTS[14])]]
    assert Counter(map(tuple, rows)) == Counter(want)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert with_restored_text(fill_in_middle(docs.where("doc_id < 0"))).count() == 0


def test_the_rates_of_forms(spark):
    table = spark.range(2000).selectExpr("id as doc_id", "'a\nb\nc' as text")
    forms = Counter(r.form for r in fill_in_middle(table, rate=40, spm_rate=90).collect())
    assert 0.35 < 1 - forms["plain"] / 2000 < 0.45
    assert 0.85 < forms["spm"] / (forms["spm"] + forms["psm"]) < 0.95


def shards_of(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append(r)
    return out


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    draw = np.random.default_rng(4)
    # A third of the rows has one text, and some texts come a few times.
    texts = ["hot text"] * 3000 + ["x" * int(n) for n in draw.integers(0, 300, 6000)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot long").repartition(7)
    rows = shard_documents(table, 8, part_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text, r.rest.slot) for r in rows) == [(i, t, i) for i, t in enumerate(texts)]
    assert all(r.size == len(r.text) + OVERHEAD for r in rows)
    shards = shards_of(rows)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert set(shards) == set(range(8)) and max(sizes) - min(sizes) < 0.02 * np.mean(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    again = shard_documents(table.repartition(3), 8, part_bytes=20_000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_copies_share_a_shard_where_sizes_allow(spark):
    table = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id % 5000) as text")
    homes = defaultdict(set)
    for r in shard_documents(table, 6).collect():
        homes[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in homes.values()) <= 5


def test_odd_rows_are_dealt_out_too(spark, docs):
    rows = shard_documents(docs, 5).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards_of(rows).values())
    assert shard_documents(docs.where("doc_id < 0"), 5).count() == 0
    assert {r.shard for r in shard_documents(docs.select("doc_id", "text"), 1).collect()} == {0}


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((s, e, p) for (s, e), p in found.items())


def runs_of_block(texts):
    offsets = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
    got = periodic_runs(np.array([w for t in texts for w in t], np.int32), offsets)
    want = [(s + o, e + o, p) for t, o in zip(texts, offsets.tolist()) for s, e, p in all_runs(t)]
    return [tuple(r) for r in got.tolist()], want


PIECES = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 12)), max_size=5)


@settings(max_examples=150, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=3), st.integers(1, 3))
def test_every_run_is_found(texts, times):
    got, want = runs_of_block([[w for part, n in pieces for w in part * n][:200] * times for pieces in texts])
    assert got == want


def test_runs_of_strings_known_to_be_hard():
    fibonacci = ["0", "01"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = [i.bit_count() % 2 for i in range(600)]
    glitch = [0, 1, 2] * 60 + [0, 1] + [0, 1, 2] * 70
    got, want = runs_of_block([[int(c) for c in fibonacci[-1]], thue_morse, glitch, glitch, [], [5]])
    assert got == want


def test_a_long_text_that_repeats_a_long_passage():
    got = periodic_runs(np.tile(np.arange(30_000, dtype=np.int32), 11), np.array([0, 330_000]))
    assert got.tolist() == [[0, 330_000, 30_000]]


def test_words_survive_splitting_and_joining():
    texts = pa.array(["  a  b", "c", "d\n", None, "", "\t\n", "é\x0bß\x1c x", "e"])
    words, begins, ends, offsets = split_words(texts)
    joined = joined_words(texts, begins, ends, offsets, np.ones(len(words), bool))
    assert joined.to_pylist() == [" ".join(WORD.findall(t or "")) for t in texts.to_pylist()]
    none = joined_words(texts, begins, ends, offsets, np.zeros(len(words), bool))
    assert none.to_pylist() == [""] * len(texts)


def test_runs_of_documents(spark):
    texts = {1: "go " * 20 + "stop", 2: None, 3: "", 4: "a b c d e f " * 3 + "a", 5: "a b " * 5, 6: "x y z"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "no " * 12, 0), (1, texts[1], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in find_periodic_runs(table).collect()}
    assert {i: [tuple(x) for x in r.runs] for i, r in found.items()} == {
        1: [(0, 20, 1)], 2: [], 3: [], 4: [(0, 19, 6)], 5: [], 6: [], None: [(0, 12, 1)],
    }
    assert {i: r.collapsed for i, r in found.items()} == {
        1: "go stop", 2: "", 3: "", 4: "a b c d e f", 5: "a b a b a b a b a b", 6: "x y z", None: "no",
    }
    digests = {r.doc_id: r for r in repeated_runs(table).collect()}
    assert tuple(digests[4])[:6] == (4, 1, 0, 19, 6, 3166)
    assert digests[4].runs_sha256 == hashlib.sha256(b"0,19,6\n").hexdigest()
    assert tuple(digests[2])[:6] == (2, 0, None, None, None, None)
    assert repeated_runs(table.where("doc_id > 9")).count() == 0
