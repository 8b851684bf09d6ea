"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the
document's word shingles have it. Two documents are linked if their
fingerprints differ in at most ``max_bits`` bits, and groups are the connected
components of the links.

Fingerprints are cut into ``max_bits + 3`` blocks. Two that differ in at most
``max_bits`` bits agree on at least three of the blocks, so they meet under one
choice of three blocks, where the Hamming distance is verified. Three blocks
hold about 27 bits, which keeps chance meetings rare in large corpora. Equal
fingerprints are merged before, and each meeting place passes on one link per
fingerprint, never all pairs.

Words stand between ASCII white space and A-Z is lower-cased. A text with fewer
words than a shingle is one shingle; a NULL or blank text has the fingerprint 0,
which links like any other. Rows with a NULL id stay alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.blocks import key_blocks, star_forest
from fundlens.operators.components import components_of_links
from fundlens.sources.tables import stored

SEED = 42
CROWD = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(words) - shingle, 0)
    places = zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[s:e], SEED) for s, e in places], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def close_pairs(bits: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints of one group at most ``max_bits`` apart; groups lie side by side."""
    left = np.arange(max(len(bits) - 1, 0))
    shift = 1
    while len(left := left[left + shift < len(bits)]) and len(left := left[group[left] == group[left + shift]]):
        near = left[np.bitwise_count(bits[left] ^ bits[left + shift]) <= max_bits]
        if len(near):
            yield near, near + shift
        shift += 1


def spanning_pairs(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of close fingerprints that connect all which close pairs connect.

    What is reached is compared only with what is not yet, so a crowd of near
    copies costs little more than one pass.
    """
    left = np.arange(len(bits))
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            part = reached[: max((1 << 20) // len(left), 1)]
            close = np.bitwise_count(bits[part, None] ^ bits[left]) <= max_bits
            hit = close.any(0)
            yield part[close.argmax(0)[hit]], left[hit]
            reached = np.concatenate([reached[len(part) :], left[hit]])
            left = left[~hit]


def linking_pairs(bits: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs that connect each group, as all its close pairs would; groups lie side by side.

    Small groups are compared together, crowded ones one by one.
    """
    begins = np.flatnonzero(np.diff(group, prepend=~group[:1]))
    sizes = np.diff(np.append(begins, len(group)))
    crowded = sizes > CROWD
    few = np.flatnonzero(np.repeat(~crowded, sizes))
    for i, j in close_pairs(bits[few], group[few], max_bits):
        yield few[i], few[j]
    for begin, size in zip(begins[crowded].tolist(), sizes[crowded].tolist()):
        for i, j in spanning_pairs(bits[begin : begin + size], max_bits):
            yield begin + i, begin + j


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; the group's smallest doc_id names it.

    ``docs`` has doc_id (long) and text; ``fingerprint`` is a signed long.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_blocks(batches, "meeting", 2 << 20):
            key, bits, first = (block.column(c).to_numpy() for c in ("meeting", "fingerprint", "first"))
            a = b = np.zeros(0, np.int64)
            for i, j in linking_pairs(bits.view(np.uint64), key, max_bits):
                a, b = np.append(a, first[i]), np.append(b, first[j])
                if len(a) > 1 << 20:
                    a, b = star_forest(a, b)
            yield pa.record_batch([pa.array(x) for x in star_forest(a, b)], names=["a", "b"])

    marked = stored(docs.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, fingerprint long"))
    distinct = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(blocks, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    meetings = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(signed)
    ]
    found = (
        distinct.select("fingerprint", "first", F.explode(F.array(*meetings)).alias("meeting"))
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(links, "a long, b long")
    )
    groups = components_of_links(found, "a", "b")
    named = distinct.join(groups, distinct["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
