"""Find all maximal repeats of the corpus with a suffix array and its common-prefix interval tree.

Strings whose windows may repeat are brought together by anchor (see
:mod:`fundlens.llm.passages`). Each block of whole anchors gets an enhanced
suffix array: its suffixes in order, with the length of the prefix that each
shares with the one before. A scan with a stack walks the intervals of the
common-prefix tree. An interval is a repeated string; it is maximal when its
occurrences are preceded by different bytes, so that it can't be extended to
the left. Every such interval is reported with all its occurrences, not only
with neighbours in the array.

Packed strings end where their anchor's windows end. A repeat that is longer
than that comes as several overlapping repeats, and the byte before a packed
string counts as different. Merged per document, they cover the whole repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlens.llm.blocks import byte_view, mixed, range_hashes, spread, window_starts
from fundlens.llm.passages import (
    byte_units, covered, merged_spans, repeated_passages, with_copies_marked, with_spans,
)

GRAM = 16


def suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray, known: int
) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): suffixes sorted within their group, and the prefix shared with the one before.

    Suffixes of a group are known to share ``known`` bytes; the first suffix of
    a group shares 0 with the one before it.
    """
    longest = int((ends - starts).max(initial=known)) - known
    padded = np.concatenate([data, np.zeros(longest + 16, np.uint8)])
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    left = np.maximum(ends - starts - known, 0)
    columns = []
    for skip in range(0, max(longest, 1), 8):
        value = eight[starts + known + skip].astype(np.uint64)
        missing = np.clip(8 - (left - skip), 0, 8).astype(np.uint64) * np.uint64(8)
        value = np.where(missing >= 64, np.uint64(0), value >> missing % np.uint64(64) << missing % np.uint64(64))
        columns.append(value)
    order = np.lexsort([left, *columns[::-1], group])
    shared = np.zeros(len(order), np.int64)
    alive = np.zeros(len(order), bool)
    alive[1:] = group[order][1:] == group[order][:-1]
    shared[alive] = known
    for value in columns:
        sorted_value = value[order]
        differ = np.zeros(len(order), np.uint64)
        differ[1:] = sorted_value[1:] ^ sorted_value[:-1]
        top = np.zeros(len(order), np.int64)
        some = differ > 0
        # The exponent of a float tells the highest set bit of its upper and lower half.
        high, low = (differ[some] >> np.uint64(32)).astype(float), (differ[some] & np.uint64(0xFFFFFFFF)).astype(float)
        top[some] = np.where(high > 0, 32 + np.frexp(high)[1], np.frexp(low)[1])
        shared[alive] += ((64 - top) // 8)[alive]
        alive &= ~some
    shortest = np.minimum(left[order], np.append(0, left[order][:-1])) + known
    return order, np.minimum(shared, shortest)


def common_prefix_intervals(shared: np.ndarray) -> list[tuple[int, int, int]]:
    """(length, first, last) of each interval of two suffixes or more, children before parents."""
    found, stack = [], []
    for i, length in enumerate([*shared.tolist()[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            found.append((depth, first, i - 1))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


@dataclass(frozen=True)
class Repeats:
    """Sorted suffixes of a block (document and place of each) and the maximal repeats among them.

    Repeat i has ``length[i]`` bytes, occurs at the suffixes ``first[i]`` to
    ``last[i]``, and ``earliest[i]`` is the smallest document there.
    """

    doc: np.ndarray
    place: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray
    earliest: np.ndarray

    def occurrences(self, at_once: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(repeat, suffix) for every occurrence, in parts of bounded size."""
        sizes = self.last - self.first + 1
        part = np.cumsum(sizes) // at_once
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1:] + 1))
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            repeat, step = spread(sizes[begin:end])
            yield begin + repeat, self.first[begin:end][repeat] + step


def repeats_of_block(table: pa.Table, shortest: int) -> Repeats | None:
    """The maximal repeats of ``shortest`` bytes or more among the strings of a block."""
    data, offsets = byte_view(table.column("passage"))
    lists = table.column("docs").combine_chunks()
    docs = lists.flatten().to_numpy()
    begins = table.column("starts").combine_chunks().flatten().to_numpy().astype(np.int64)
    counts = np.diff(lists.offsets.to_numpy())
    entries = np.cumsum(counts) - counts

    starts = window_starts(offsets, shortest)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    keys = range_hashes(data, starts, starts + shortest)
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    sizes = np.diff(np.append(new, len(order)))
    # Only strings with several documents and several preceding bytes can start a maximal repeat.
    before = np.where(starts > offsets[owner], data[np.maximum(starts - 1, 0)].astype(int), 256)[order]
    low, high = np.minimum.reduceat(before, new), np.maximum.reduceat(before, new)
    least = np.minimum.reduceat(docs, entries)[owner[order]]
    most = np.maximum.reduceat(docs, entries)[owner[order]]
    several = np.minimum.reduceat(least, new) < np.maximum.reduceat(most, new)
    keep = np.repeat(several & ((low != high) | (high == 256)), sizes)
    group = np.repeat(np.arange(len(new)), sizes)[keep]
    string = owner[order][keep]
    start = starts[order][keep]

    # A string that several documents hold is as many equal suffixes.
    suffix, step = spread(counts[string])
    entry = entries[string[suffix]] + step
    start, group, string = start[suffix], group[suffix], string[suffix]
    if not len(start):
        return None
    order, shared = suffix_array(data, start, offsets[string + 1], group, shortest)
    entry, start, string = entry[order], start[order], string[order]
    doc, place = docs[entry], begins[entry] + start - offsets[string]
    previous = np.where(start > offsets[string], data[np.maximum(start - 1, 0)].astype(int), 256)
    intervals = np.array(common_prefix_intervals(shared), np.int64).reshape(-1, 3)
    length, first, last = intervals.T
    pairs = np.stack([first, last + 1], 1).ravel()
    ends = lambda f, x, edge: f.reduceat(np.append(x, edge), pairs)[::2]
    top = ends(np.maximum, previous, 0)
    diverse = (top == 256) | (ends(np.minimum, previous, 999) != top)
    earliest = ends(np.minimum, doc, np.iinfo(np.int64).max)
    diverse &= earliest < ends(np.maximum, doc, np.iinfo(np.int64).min)
    return Repeats(doc, place, *(x[diverse] for x in (length, first, last, earliest)))


def all_occurrences(table: pa.Table, shortest: int) -> Iterator[pa.RecordBatch]:
    """(repeat_id, length, first_doc, doc_id, begin) for each occurrence of each repeat."""
    found = repeats_of_block(table, shortest)
    if found is None:
        return
    # An anchor is in one block only, so ids that count up from its scrambled value are unique.
    base = mixed(table.column("anchor").to_numpy()[:1].view(np.uint64)).view(np.int64)
    for repeat, suffix in found.occurrences():
        yield pa.record_batch(
            [pa.array(base + repeat), pa.array(found.length[repeat], pa.int32()), pa.array(found.earliest[repeat]),
             pa.array(found.doc[suffix]), pa.array(found.place[suffix])],
            names=["repeat_id", "length", "first_doc", "doc_id", "begin"],
        )


def later_occurrences(table: pa.Table, shortest: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, begin, end) of each suffix that repeats an earlier document, by its longest such repeat."""
    found = repeats_of_block(table, shortest)
    if found is None:
        return
    longest = np.zeros(len(found.doc), np.int64)
    for repeat, suffix in found.occurrences():
        later = found.doc[suffix] > found.earliest[repeat]
        np.maximum.at(longest, suffix[later], found.length[repeat[later]])
    hit = np.flatnonzero(longest)
    yield pa.record_batch(
        [pa.array(found.doc[hit]), pa.array(found.place[hit], pa.int32()),
         pa.array(found.place[hit] + longest[hit], pa.int32())],
        names=["doc_id", "begin", "end"],
    )


def maximal_repeats(docs: DataFrame, shortest: int = 50) -> DataFrame:
    """One row per occurrence of each maximal repeat: (repeat_id, length, first_doc, doc_id, begin).

    ``docs`` comes from :func:`with_copies_marked`. Copies of whole documents are
    left out, since each repeats in full what the first of them has. Lengths and places count UTF-8 bytes.
    Only strings of ``shortest`` bytes or more that occur in two documents are
    reported; ``first_doc`` is the smallest id among their documents.
    """
    return repeated_passages(
        docs,
        byte_units,
        shortest,
        GRAM,
        lambda table: all_occurrences(table, shortest),
        "repeat_id long, length int, first_doc long, doc_id long, begin long",
    )


def remove_repeated_bytes(docs: DataFrame, shortest: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256) for each row of ``docs``.

    Every byte goes that lies in a string of ``shortest`` bytes that also starts
    in a document with a smaller id. ``kept`` holds the other bytes (binary, as
    a cut may split a character) and ``n_spans`` counts the runs removed. A NULL
    text is empty; a row with a NULL id loses nothing; repeated rows with one id
    lose the same places, except that a copy of an earlier document goes alone.
    """
    rows = with_copies_marked(docs.select("doc_id", "text"))
    spans = repeated_passages(
        rows,
        byte_units,
        shortest,
        GRAM,
        lambda table: merged_spans(later_occurrences(table, shortest)),
        "doc_id long, begin int, end int",
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            columns = (batch.column(c) for c in ("text", "begins", "ends"))
            for text, begin, end in zip(*columns):
                raw = (text.as_py() or "").encode()
                kept, runs = raw, 0
                if begin.is_valid and len(raw) >= shortest:
                    gone = covered(len(raw), *(x.values.to_numpy() for x in (begin, end)))
                    runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((len(raw), len(raw) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
            size, gone, runs, kept, digest = zip(*out) if out else [()] * 5
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, gone, runs)),
                 pa.array(kept, pa.binary()), pa.array(digest, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return with_spans(rows, spans).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
