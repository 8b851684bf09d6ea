"""Find every periodic run of words in a text, such as a line or phrase repeated over and over.

A run is a stretch of words that repeats its first ``period`` words at least
once in full, has no smaller period, and can't be extended. All runs are found:

* Periods of up to ``SHORT`` words are found by comparing the words with
  themselves, shifted.
* Longer ones are found at scales t = 4, 8, 16, ..., each for periods from
  3t - 1 to 6t - 2. A string synchronising set picks positions by the smallest hash among the
  t-word fragments near by, so that equal surroundings of 2t words are always picked
  alike. Two picked positions with equal surroundings propose their distance as a
  period; comparing words from there on either confirms a run or not.
* Fragments with a period of at most t / 3 are left out of the picking, or their
  equal hashes would pick every position. Longer periods may hide where
  one such highly periodic region ends and another begins. The regions are known from smaller
  scales, and the periods that fit two neighbours follow from their borders.

Most texts have no 8 words twice and are done after the first step. The work on a
text grows with its words times the logarithm of its longest period, and takes
about 150 bytes for each word of a text that repeats itself.

Words are what stands between ASCII white space. A NULL or blank text has none.
Rows are independent of each other, so repeated ones and those with a NULL id
get results like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlens.llm.blocks import as_texts, byte_view, mixed, text_blocks, window_starts

SHORT = 10
FIRST_SCALE = 4


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(number of each word, its first byte, the byte after it, offset of each text and the end).

    Equal words have equal numbers.
    """
    data, where = byte_view(texts)
    solid = (data != 32) & ((data < 9) | (data > 13))
    before = np.concatenate([[False], solid[:-1]])
    before[where[:-1][where[:-1] < len(data)]] = False
    begins = np.flatnonzero(solid & ~before)
    after = np.concatenate([solid[1:], [False]])
    after[where[1:][where[1:] > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    edges = np.append(0, np.cumsum(ends - begins))
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(data[solid].tobytes())]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), buffers)
    return words.dictionary_encode().indices.to_numpy(), begins, ends, np.searchsorted(begins, where)


class Runs:
    """Runs found so far as (start, end, period), with positions in the words of a block."""

    def __init__(self) -> None:
        self.found: list[np.ndarray] = [np.zeros((0, 3), np.int64)]

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        self.found.append(np.stack([start, end, period], axis=1))

    def smallest(self) -> np.ndarray:
        """Each stretch once, with its smallest period, in order."""
        rows = np.concatenate(self.found)
        rows = rows[np.lexsort(rows.T[::-1])]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        self.found = [rows[new]]
        return self.found[0]


def short_runs(words: np.ndarray, text: np.ndarray, runs: Runs) -> None:
    """Add the runs with a period of up to ``SHORT`` words."""
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        same = (words[period:] == words[:-period]) & (text[period:] == text[:-period])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        start, end = edges[::2], edges[1::2]
        long = end - start >= period
        runs.add(start[long], end[long] + period, np.full(long.sum(), period))


def agreement(words: np.ndarray, left: int, right: int, low: int, high: int) -> tuple[int, int]:
    """How far the words from ``left`` and from ``right`` on agree: (backwards, forwards), within [low, high)."""
    ahead, step = 0, 64
    while right + ahead < high:
        size = min(step, high - right - ahead)
        differ = words[left + ahead : left + ahead + size] != words[right + ahead : right + ahead + size]
        if differ.any():
            ahead += int(differ.argmax())
            break
        ahead, step = ahead + size, step * 2
    back, step = 0, 64
    while left - back > low:
        size = min(step, left - back - low)
        differ = words[left - back - size : left - back] != words[right - back - size : right - back]
        if differ.any():
            back += int(differ[::-1].argmax())
            break
        back, step = back + size, step * 2
    return back, ahead


def highly_periodic(found: np.ndarray, scale: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(regions of a period of at most a third of the scale, where a fragment of that length lies in one)."""
    regions = found[(found[:, 2] * 3 <= scale) & (found[:, 1] - found[:, 0] >= scale)]
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, regions[:, 0], 1)
    np.add.at(steps, regions[:, 1] - scale + 1, -1)
    return regions, np.cumsum(steps[:-1]) > 0


def synchronising(fragments: np.ndarray, left_out: np.ndarray, scale: int) -> np.ndarray:
    """Positions i where the smallest hash of the fragments i to i + scale is at either end."""
    hashes = np.maximum(mixed(fragments.astype(np.uint64) + np.uint64(1)), np.uint64(1)) - np.uint64(1)
    none = np.uint64(2**64 - 1)
    hashes[left_out] = none
    low, span = hashes, 1
    while span * 2 <= scale + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    count = len(hashes) - scale
    low = np.minimum(low[:count], low[scale + 1 - span :][:count])
    return np.flatnonzero((low != none) & ((low == hashes[:count]) | (low == hashes[scale:])))


def proposed_periods(
    picked: np.ndarray, surroundings: np.ndarray, text: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of picked positions with equal surroundings whose distance suits the scale."""
    order = picked[np.argsort(surroundings[picked], kind="stable")]
    position, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = 1
    while step < len(order):
        first, second = order[:-step], order[step:]
        near = (surroundings[first] == surroundings[second]) & (second - first <= 6 * scale - 2)
        if not near.any():
            break
        good = near & (second - first >= 3 * scale - 1) & (text[first] == text[second])
        position.append(first[good])
        distance.append((second - first)[good])
        step += 1
    return np.concatenate(position), np.concatenate(distance)


def confirmed(
    words: np.ndarray, offsets: np.ndarray, text: np.ndarray, position: np.ndarray, distance: np.ndarray, runs: Runs
) -> None:
    """Add the runs that the proposals are right about; each is compared once."""
    order = np.lexsort([position, distance])
    position, distance = position[order], distance[order]
    key = distance * (len(words) + 1) + position
    found, at = [], 0
    while at < len(key):
        left, period = int(position[at]), int(distance[at])
        low, high = int(offsets[text[left]]), int(offsets[text[left] + 1])
        back, ahead = agreement(words, left, left + period, low, high)
        if back + ahead >= period:
            found.append((left - back, left + ahead + period, period))
        at = int(np.searchsorted(key, key[at] + max(ahead, 1)))
    if found:
        runs.add(*np.array(found, np.int64).T)


def runs_between(
    words: np.ndarray, offsets: np.ndarray, text: np.ndarray, regions: np.ndarray, low: int, high: int, runs: Runs
) -> None:
    """Add the runs with a period from ``low`` to ``high`` whose halves lie in two neighbouring regions."""
    beyond = [np.zeros((0, 2), np.int64)]
    regions = regions[np.lexsort([regions[:, 0], regions[:, 2]])]
    touch = (regions[1:, 2] == regions[:-1, 2]) & (regions[1:, 0] <= regions[:-1, 1])
    touch &= text[regions[1:, 0]] == text[regions[:-1, 0]]
    for i in np.flatnonzero(touch).tolist():
        (start, border, period), (begin, end, _) = regions[i].tolist(), regions[i + 1].tolist()
        most = min(high, border - start, end - begin)
        if most < low:
            continue
        root = words[start : start + period]
        turns = np.lib.stride_tricks.sliding_window_view(words[begin : begin + 2 * period - 1], period)
        same = np.flatnonzero((turns[:, 0] == root[0]) & (turns[:, -1] == root[-1]))
        turn = next((t for t in same.tolist() if (turns[t] == root).all()), None)
        if turn is None:
            continue
        first = (begin + turn - start) % period
        periods = np.arange(low + (first - low) % period, most + 1, period)
        left, right = np.maximum(start, begin - periods), np.minimum(end, border + periods)
        long = right - left >= 2 * periods
        # A run may go beyond the regions only where both end one period apart.
        open_ = long & ((begin - periods == start) | (border + periods == end))
        beyond.append(np.stack([left[open_], periods[open_]], axis=1))
        long &= ~open_
        runs.add(left[long], right[long], periods[long])
    confirmed(words, offsets, text, *np.concatenate(beyond).T, runs)


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, the same for equal pairs."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1].ravel()


def doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Names of fragments of twice the ``size``; one that would reach beyond the end has a name of no use."""
    return pair_names(names, np.append(names[size:], np.zeros(min(size, len(names)), names.dtype)))


def repeating_texts(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts may have the same 2 * ``FIRST_SCALE`` words at two places."""
    width = 2 * FIRST_SCALE
    starts = window_starts(offsets, width)
    hashes = mixed(words.astype(np.uint64) + np.uint64(1))
    span = 1
    while span < width:
        hashes = mixed(hashes[:-span] + mixed(hashes[span:])) if len(hashes) > span else hashes
        span *= 2
    text = np.searchsorted(offsets, starts, side="right") - 1
    # Windows are told apart by text too.
    keys = hashes[starts] ^ mixed(text.astype(np.uint64) + np.uint64(1)) if len(starts) else np.zeros(0, np.uint64)
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    return np.unique(text[order[again]])


def periodic_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run in the texts of a block, in order.

    ``words`` has a number for each word, ``offsets`` the first word of each text and the end.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    runs = Runs()
    short_runs(words, text, runs)
    longest = np.diff(offsets)
    chosen = repeating_texts(words, offsets)
    chosen = chosen[longest[chosen] >= 2 * (SHORT + 1)]
    if len(chosen):
        # Only texts that repeat themselves go on, side by side.
        take = np.concatenate([np.arange(offsets[t], offsets[t + 1]) for t in chosen.tolist()])
        inner = np.append(0, np.cumsum(longest[chosen]))
        found = long_runs(words[take], inner)
        runs.add(take[found[:, 0]], take[found[:, 1] - 1] + 1, found[:, 2])
    return runs.smallest()


def long_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The runs with a period above ``SHORT``, and some shorter ones, as (start, end, period)."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    runs = Runs()
    short_runs(words, text, runs)
    scale = FIRST_SCALE
    fragments = doubled(doubled(words.astype(np.int64), 1), 2)
    longest = int(np.diff(offsets).max())
    while 2 * (3 * scale - 1) <= longest:
        surroundings = doubled(fragments, scale)
        regions, inside = highly_periodic(runs.smallest(), scale, len(words))
        runs_between(words, offsets, text, regions, 3 * scale - 1, 6 * scale - 2, runs)
        picked = synchronising(fragments, inside, scale)
        picked = picked[picked + 2 * scale <= offsets[text[picked] + 1]]
        position, distance = proposed_periods(picked, surroundings, text, scale)
        confirmed(words, offsets, text, position, distance, runs)
        fragments, scale = surroundings, scale * 2
    return runs.smallest()


def find_periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs`` (doc_id long, text).

    ``runs`` lists (start, length, period) of those with ``least_words`` or more, by start, then period,
    counted in words from 0. ``collapsed`` has the words joined by one space,
    without what a run repeats after its first period.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words, begins, ends, offsets = split_words(block.column("text"))
            found = periodic_runs(words, offsets)
            found = found[found[:, 1] - found[:, 0] >= least_words]
            text = np.searchsorted(offsets, found[:, 0], side="right") - 1
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, found[:, 0] + found[:, 2], 1)
            np.add.at(steps, found[:, 1], -1)
            kept = np.cumsum(steps[:-1]) == 0
            fields = (found[:, 0] - offsets[text], found[:, 1] - found[:, 0], found[:, 2])
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()),
                pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"]),
            )
            yield pa.record_batch(
                [block.column("doc_id"), pa.array(np.diff(offsets)), lists,
                 joined_words(block.column("text"), begins, ends, offsets, kept)],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def joined_words(
    texts: pa.Array, begins: np.ndarray, ends: np.ndarray, offsets: np.ndarray, kept: np.ndarray
) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, _ = byte_view(texts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[kept]
    begins, ends = begins[kept], ends[kept]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    into = np.append(0, np.cumsum(ends - begins + ~last))
    out = np.full(into[-1], 32, np.uint8)
    out[stretches(into[:-1], into[1:] - ~last, len(out))] = data[stretches(begins, ends, len(data))]
    return as_texts(out, into[np.searchsorted(text, np.arange(len(offsets)))])


def stretches(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the stretches, which don't overlap."""
    steps = np.zeros(size + 1, np.int8)
    steps[begins] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8) > 0
