"""Find, over a whole corpus, the passages that may repeat, and bring equal ones together.

A document is a sequence of units (words or bytes). Every window of ``window``
units has an anchor: the smallest hash among the short grams inside it. Equal
windows have equal anchors, and consecutive windows mostly share theirs, so a
run of them travels as one packed string. A document whose whole text an earlier
one has is a copy; only the first of equal texts takes part in what follows:

1. Each document lists its anchors. One shuffle by anchor finds those that
   occur in two documents at least; all others cannot lie in a repeat.
2. Documents pack the runs of those anchors into strings. Equal strings of one
   block of documents travel once, with the list of their places.
3. The strings are dealt out by anchor and sorted, and a function of the caller
   compares the windows of a block of whole anchors.

Runs are at most ``window`` windows long, so no string exceeds twice the window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.blocks import byte_view, key_blocks, mixed, range_hashes, spread, text_blocks
from fundlens.operators.joins import skew_safe_join
from fundlens.sources.tables import stored, stored_by


@dataclass(frozen=True)
class Units:
    """Texts of a block as one byte string and the place of every unit in it.

    ``data[at[i]:at[i + 1]]`` is unit i; document d has the units
    ``offsets[d]`` to ``offsets[d + 1]``.
    """

    data: bytes
    at: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray


def word_units(texts: pa.Array, gram: int = 4) -> Units:
    """Words between ASCII white space, each followed by one space."""
    raw, where = byte_view(texts)
    raw = raw.tobytes()
    joined = [b" ".join(raw[s:e].split()) for s, e in zip(where[:-1].tolist(), where[1:].tolist())]
    data = b"".join(t + b" " if t else t for t in joined)
    view = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(view == 32) + 1
    at = np.concatenate([[0], ends]).astype(np.int64)
    sizes = np.cumsum([0, *(len(t) + 1 if t else 0 for t in joined)])
    words = range_hashes(view, at[:-1], at[1:])
    padded = np.concatenate([words, np.zeros(gram, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for i in range(gram):
        grams = mixed(grams + padded[i : i + len(words)])
    return Units(data, at, np.searchsorted(at, sizes), grams)


def byte_units(texts: pa.Array) -> Units:
    """Every byte of the UTF-8 text; a gram has sixteen of them."""
    view, offsets = byte_view(texts)
    padded = np.concatenate([view, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(view) + 8, "<u8", padded, strides=(1,)).astype(np.uint64)
    grams = mixed(mixed(eight[: len(view)]) + eight[8:])
    return Units(view.tobytes(), np.arange(len(view) + 1), offsets, grams)


def anchored_runs(units: Units, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first unit, unit after the last, anchor) of each run of windows that share an anchor.

    Anchors keep 48 bits. Different ones that become equal only meet in vain.
    """
    n, width = len(units.grams), window - gram + 1
    ends = np.repeat(units.offsets[1:], np.diff(units.offsets))
    first = np.flatnonzero(np.arange(n) + window <= ends)
    if not len(first):
        return first, first, np.zeros(0, np.int64)
    low, span = units.grams, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: n - width + 1], low[width - span :])[first]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1] + 1) | (low[1:] != low[:-1])
    _, position = spread(np.diff(np.append(np.flatnonzero(new), len(first))))
    starts = np.flatnonzero(position % window == 0)
    lengths = np.diff(np.append(starts, len(first)))
    return first[starts], first[starts] + lengths - 1 + window, (low[starts] >> np.uint64(16)).view(np.int64)


def repeated_passages(
    docs: DataFrame,
    units: Callable[[pa.Array], Units],
    window: int,
    gram: int,
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Rows that ``compare`` gives for all strings whose anchor occurs in two different texts.

    ``docs`` comes from :func:`with_copies_marked`; a NULL doc_id matches nothing. ``compare``
    gets tables of (anchor, passage, docs, starts): a string, the documents that
    hold it and the unit at which it starts there.
    """

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            parts = units(block.column("text"))
            start, _, anchor = anchored_runs(parts, window, gram)
            doc = np.searchsorted(parts.offsets, start, side="right") - 1
            ids = block.column("doc_id").take(pa.array(doc))
            yield pa.record_batch([ids, pa.array(anchor)], names=["doc_id", "anchor"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            parts = units(block.column("text"))
            start, stop, anchor = anchored_runs(parts, window, gram)
            doc = np.searchsorted(parts.offsets, start, side="right") - 1
            wanted = block.column("anchors")
            owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            tag = lambda d, a: mixed(d.astype(np.uint64)) ^ a.view(np.uint64)
            keep = np.isin(tag(doc, anchor), tag(owner, wanted.flatten().to_numpy()))
            start, stop, anchor, doc = start[keep], stop[keep], anchor[keep], doc[keep]
            if not len(start):
                continue
            places = zip(parts.at[start].tolist(), parts.at[stop].tolist())
            found = pa.array([parts.data[s:e] for s, e in places], pa.binary()).dictionary_encode()
            codes = found.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            begins = np.flatnonzero(np.diff(codes[order], prepend=-1))
            offsets = pa.array(np.append(begins, len(order)), pa.int32())
            ids = block.column("doc_id").take(pa.array(doc[order]))
            local = start - parts.offsets[doc]
            yield pa.record_batch(
                [
                    pa.array(anchor[order[begins]]),
                    found.dictionary.take(pa.array(codes[order[begins]])),
                    pa.ListArray.from_arrays(offsets, ids),
                    pa.ListArray.from_arrays(offsets, pa.array(local[order], pa.int32())),
                ],
                names=["anchor", "passage", "docs", "starts"],
            )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_blocks(batches, "anchor"):
            yield from compare(block)

    first_of_equal = docs.where("doc_id is not null and not copy").select("doc_id", "text")
    anchors = first_of_equal.mapInArrow(list_anchors, "doc_id long, anchor long")
    same = Window.partitionBy("anchor")
    # Each step is stored before the next one begins, so that only its own shuffle takes room on disk.
    shared = stored(
        anchors.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
        .where(F.col("low") < F.col("high"))
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    return stored(
        first_of_equal.join(shared, "doc_id")
        .mapInArrow(pack, "anchor long, passage binary, docs array<long>, starts array<int>")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare_blocks, schema)
    )


def with_copies_marked(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``copy``: whether a smaller doc_id has the same whole text.

    The rows are stored by doc_id, as all that is found out about a document is joined to them later.
    """
    digests = stored(docs.where("doc_id is not null and text is not null").select("doc_id", F.md5("text").alias("digest")))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = skew_safe_join(digests, first.withColumnRenamed("digest", "_same"), "digest", "_same", ["doc_id"])
    # An id that comes with several texts may be a copy with one of them only.
    copied = copies.where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("_copied"))
    copy = F.coalesce(F.array_contains("_copied", F.md5("text")), F.lit(False))
    return stored_by(docs.join(copied, "doc_id", "left").select(*docs.columns, copy.alias("copy")), "doc_id")


def merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, begin, end) with those that overlap within a batch made one."""
    for batch in batches:
        doc, begin, end = (batch.column(c).to_numpy() for c in ("doc_id", "begin", "end"))
        if not len(doc):
            continue
        order = np.lexsort([begin, doc])
        doc, begin, end = doc[order], begin[order], end[order].astype(np.int64)
        number = np.cumsum(np.diff(doc, prepend=doc[0]) != 0)
        reach = np.maximum.accumulate(number << 32 | end) & 0xFFFFFFFF
        new = np.ones(len(doc), bool)
        new[1:] = (number[1:] != number[:-1]) | (begin[1:] > reach[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc)) - 1
        yield pa.record_batch(
            [pa.array(doc[first]), pa.array(begin[first], pa.int32()), pa.array(reach[last], pa.int32())],
            names=["doc_id", "begin", "end"],
        )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with (begins, ends) of their spans in place of ``copy``; a copy has one span without an end."""
    merged = spans.mapInArrow(merged_spans, "doc_id long, begin int, end int")
    found = merged.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return docs.join(found, "doc_id", "left").select(
        *[c for c in docs.columns if c != "copy"],
        F.when(F.col("copy"), F.array(F.lit(0))).otherwise(F.col("spans.begin")).alias("begins"),
        F.when(F.col("copy"), F.array(F.lit(2**31 - 1))).otherwise(F.col("spans.end")).alias("ends"),
    )


def covered(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in a span; what reaches beyond the end is cut."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, np.minimum(begins, size), 1)
    np.add.at(steps, np.minimum(ends, size), -1)
    return np.cumsum(steps[:-1]) > 0
