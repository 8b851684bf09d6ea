"""Text operators against brute force, on small corpora with odd rows."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from fundlens.llm.packing import pack_documents
from fundlens.llm.simhash import linking_pairs, simhash_groups
from fundlens.llm.substring_dedup import remove_repeated_passages
from fundlens.llm.suffix_repeats import maximal_repeats, remove_repeated_bytes
from fundlens.llm.passages import with_copies_marked
from fundlens.llm.token_counts import token_counts

RANDOM = np.random.default_rng(5)
WORDS = ["".join(RANDOM.choice(list("abcdeéß"), 5)) for _ in range(900)]


def prose(n):
    return " ".join(RANDOM.choice(WORDS, n))


PASSAGE = prose(70)
# Texts are made up for the test: copies, shared passages, one character repeated, odd white space.
TEXTS = [
    prose(200), None, "", " \t\n", PASSAGE, prose(30) + "\n" + PASSAGE + "  " + prose(40), PASSAGE, "x" * 400,
    "ab " * 150, "y" + "x" * 300, "ab " * 120 + "end", prose(3000), "a", prose(49), "<|endoftext|>  a b<|endoftext|> c",
    "don't  we'll\n\n new\x1c x\x85y  Σς", PASSAGE + " " + PASSAGE,
]
TEXTS += [TEXTS[0] + " tail", TEXTS[11]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def kept_units(split, join, window=50):
    first, units, out = {}, {i: split((t or "").encode()) for i, t in enumerate(TEXTS)}, {}
    for i, u in units.items():
        for p in range(len(u) - window + 1):
            first.setdefault(bytes(u[p : p + window]) if isinstance(u, bytes) else tuple(u[p : p + window]), i)
    for i, u in units.items():
        gone = bytearray(len(u))
        for p in range(len(u) - window + 1):
            if first[bytes(u[p : p + window]) if isinstance(u, bytes) else tuple(u[p : p + window])] < i:
                gone[p : p + window] = b"\1" * window
        kept = join([x for x, g in zip(u, gone) if not g])
        runs = len([g for g in bytes(gone).split(b"\0") if g])
        out[i] = (len(u), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_brute_force(docs, empty):
    want = {i: (n, gone, digest) for i, (n, gone, _, digest) in kept_units(bytes.split, b" ".join).items()}
    rows = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert {r.rest.n_words for r in rows} == set(range(len(TEXTS)))
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_bytes_match_brute_force(docs, empty):
    want = kept_units(bytes, bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()}
    assert got == want
    assert remove_repeated_bytes(empty).count() == 0


def test_a_copy_takes_no_other_text_of_its_id_along(spark):
    one, other = prose(90), prose(90)
    rows = [(1, one), (2, one), (2, other), (3, other)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = [(1, 90, 0), (2, 90, 0), (2, 90, 90), (3, 90, 90)]
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(df).collect()) == whole
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_bytes(df).collect())
    assert got == [(1, 0), (2, 0), (2, len(one.encode())), (3, len(other.encode()))]


def test_maximal_repeats_are_equal_strings(docs):
    groups = defaultdict(set)
    for r in maximal_repeats(with_copies_marked(docs)).collect():
        groups[r.repeat_id].add(TEXTS[r.doc_id].encode()[r.begin : r.begin + r.length])
        assert r.length >= 50 and r.first_doc <= r.doc_id
    assert groups and all(len(g) == 1 for g in groups.values())


def test_simhash_groups_match_all_pairs(spark, docs, empty):
    def mark(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))]
        return sum(1 << b for b in range(64) if words and sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = [mark(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(TEXTS)) if (marks[i] ^ marks[j]).bit_count() <= 4) for i in range(len(TEXTS))]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (marks[i], group[i]) for i in range(len(TEXTS))}
    assert simhash_groups(empty).count() == 0


def test_token_counts_match_the_tokenizer(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()} == want
    assert token_counts(empty, path).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(docs, path, capacity=256).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id][r.start] = ids.tolist()
        sequences[r.sequence_id][r.offset] = r.length
    for i, t in enumerate(TEXTS):
        assert sum((x for _, x in sorted(pieces[i].items())), []) == whole.encode(t or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        assert sorted(parts) == np.cumsum([0, *(n for _, n in sorted(parts.items()))])[:-1].tolist()
        assert sum(parts.values()) <= 256
    assert pack_documents(empty, path).count() == 0


def test_sequences_have_little_padding(spark):
    sizes = RANDOM.integers(0, 700, 2000)
    table = spark.createDataFrame([(i, "a " * int(n)) for i, n in enumerate(sizes)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(table, path, capacity=1024, keep_ids=False).collect()
    total = sum(r.length for r in rows)
    assert total == int(sizes.sum()) + len(sizes)
    assert len({r.sequence_id for r in rows}) * 1024 <= 1.05 * total


def test_crowded_fingerprints_connect_as_all_pairs_do():
    draw = np.random.default_rng(3)
    bits, group = [], []
    for g, size in enumerate([1, 2, 5, 33, 400, 1, 300]):
        centres = draw.integers(0, 2**64, 3, np.uint64)
        flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (size, 4), np.uint64), axis=1)
        bits.append(centres[draw.integers(0, 3, size)] ^ flips)
        group.append(np.full(size, g))
    bits, group = np.concatenate(bits), np.concatenate(group)

    def parts(pairs):
        label = np.arange(len(bits))
        for i, j in pairs:
            low, high = sorted((label[i], label[j]))
            label[label == high] = low
        return label.tolist()

    close = (np.bitwise_count(bits[:, None] ^ bits) <= 4) & (group[:, None] == group)
    found = [(i, j) for a, b in linking_pairs(bits, group, 4) for i, j in zip(a.tolist(), b.tolist())]
    assert all(close[i, j] for i, j in found)
    assert parts(found) == parts(zip(*np.nonzero(np.triu(close, 1))))
    assert list(linking_pairs(bits[:0], group[:0], 4)) == []
