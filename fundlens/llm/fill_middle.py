"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two of its line ends into prefix, middle and suffix, which
are written in another order behind markers. Rearranging only displaces bytes:
within a part, every byte moves by the same distance. The distances of a whole
block of documents are set up as differences at the cuts, summed up, and used to
scatter the bytes into the outputs. Gathering by the same distances, found from
the markers of an output, restores the texts.

Two forms are in use: ``psm`` (prefix, suffix, middle) and ``spm`` (suffix,
prefix, middle). A document stays ``plain`` if it is empty, holds a marker
itself, or falls outside the share of documents to rearrange. Cuts and form come
from a hash of the document's id, so every run makes the same choice.

A NULL text is empty. A NULL id counts as an empty one. Repeated rows are
documents of their own that are rearranged alike. The work on a text takes
about three times its size, and 8 bytes for each of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.blocks import as_texts, byte_view, text_blocks

MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
SIZE = 3
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
STRIP = 1 << 20
_PARTS = ("prefix", "middle", "suffix")
_OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def marker_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, position) of every marker that lies within one text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) >= SIZE else np.zeros(0, np.int64)
    at = at[data[at + 2] == ord(">")]
    at = at[np.isin(data[at + 1], [m[1] for m in MARKERS.values()])]
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + SIZE <= offsets[text + 1]
    return text[inside], at[inside]


def displacements(edges: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Strip by strip, where each byte goes: those from ``edges[i]`` on move by ``shifts[i]``.

    ``edges`` ascends; of equal ones the last counts.
    """
    steps = np.diff(shifts, prepend=0)
    moved = 0
    for start in range(0, size, STRIP):
        stop = min(start + STRIP, size)
        first, last = np.searchsorted(edges, [start, stop])
        change = np.zeros(stop - start, np.int64)
        np.add.at(change, edges[first:last] - start, steps[first:last])
        change[0] += moved
        shift = np.cumsum(change)
        moved = shift[-1]
        yield slice(start, stop), shift + np.arange(start, stop)


def part_places(lengths: dict[str, np.ndarray], forms: np.ndarray) -> dict[str, np.ndarray]:
    """Where each part begins in its output, for texts of a form that isn't plain."""
    places = {part: np.zeros(len(forms), np.int64) for part in _PARTS}
    for form, order in FORMS.items():
        at = np.zeros(len(forms), np.int64)
        for part in order:
            at += SIZE
            places[part] = np.where(forms == form, at, places[part])
            at += lengths[part]
    return places


def rearranged(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, forms: np.ndarray
) -> pa.Array:
    """The output of each text: its bytes scattered behind the markers of its form.

    ``cuts`` has a row for each text: where its middle and its suffix begin in ``data``.
    """
    begin, end = offsets[:-1], offsets[1:]
    plain = forms == "plain"
    lengths = dict(zip(_PARTS, (cuts[:, 0] - begin, cuts[:, 1] - cuts[:, 0], end - cuts[:, 1])))
    into = np.append(0, np.cumsum(end - begin + np.where(plain, 0, SIZE * len(_PARTS))))
    places = part_places(lengths, forms)
    edges = np.stack([begin, cuts[:, 0], cuts[:, 1]], axis=1)
    inside = np.stack([np.where(plain, edges[:, i] - begin, places[p]) for i, p in enumerate(_PARTS)], axis=1)
    shifts = into[:-1, None] + inside - edges
    out = np.empty(into[-1], np.uint8)
    for strip, to in displacements(edges.ravel(), shifts.ravel(), len(data)):
        out[to] = data[strip]
    for part, marker in MARKERS.items():
        first = (into[:-1] + places[part])[~plain] - SIZE
        for i, byte in enumerate(marker):
            out[first + i] = byte
    return as_texts(out, into)


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that were rearranged, gathered from their outputs and forms alone."""
    data, offsets = byte_view(outputs)
    begin, end = offsets[:-1], offsets[1:]
    changed = np.flatnonzero(forms != "plain")
    text, at = marker_starts(data, offsets)
    # An output of another form has one marker before each of its three parts.
    first, second, third = at[np.isin(text, changed)].reshape(-1, 3).T
    sizes = (second - first - SIZE, third - second - SIZE, end[changed] - third - SIZE)
    lengths = {part: np.zeros(len(forms), np.int64) for part in _PARTS}
    for form, order in FORMS.items():
        mine = forms[changed] == form
        for part, size in zip(order, sizes):
            lengths[part][changed[mine]] = size[mine]
    places = part_places(lengths, forms)
    into = np.append(0, np.cumsum(end - begin - np.where(forms == "plain", 0, SIZE * len(_PARTS))))
    edges, shifts = [], []
    at = into[:-1].copy()
    for part in _PARTS:
        edges.append(at.copy())
        shifts.append(np.where(forms == "plain", begin - into[:-1], begin + places[part] - at))
        at += lengths[part]
    edges, shifts = np.stack(edges, axis=1).ravel(), np.stack(shifts, axis=1).ravel()
    out = np.empty(into[-1], np.uint8)
    for strip, source in displacements(edges, shifts, len(out)):
        out[strip] = data[source]
    return as_texts(out, into)


def line_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of lines of each text, where its middle and its suffix begin).

    A line ends after its line break or with the text. Each of the two ``draws``
    of a text, modulo the number of lines plus one, is a number of lines.
    """
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets)
    count = np.diff(first)
    begin, end = offsets[:-1], offsets[1:]
    filled = np.flatnonzero(end > begin)
    lines = count.copy()
    lines[filled] += data[end[filled] - 1] != 10
    chosen = np.sort(draws % (lines + 1)[:, None], axis=1)
    ends = np.append(breaks + 1, 0)[np.minimum(first[:-1, None] + chosen - 1, len(breaks))]
    cuts = np.where(chosen > count[:, None], end[:, None], ends)
    return lines, np.where(chosen == 0, begin[:, None], cuts)


def code_points(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The number of characters in each stretch of UTF-8 bytes."""
    return np.array([np.count_nonzero((data[a:b] & 0xC0) != 0x80) for a, b in zip(begin, end)], np.int64)


def draw(number: int, salt: int) -> Column:
    """The ``number``-th of four random 32-bit values that belong to a document's id."""
    text = F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(text, 256), 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, rate: int = 100, spm_rate: int = 50, salt: int = 7) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of ``docs`` (doc_id, text).

    ``n`` is the number of lines. Of 100 documents about ``rate`` are rearranged,
    and of 100 of these about ``spm_rate`` begin with the suffix.
    """
    form = F.when(draw(3, salt) % 100 >= rate, "plain").when(draw(4, salt) % 100 < spm_rate, "spm").otherwise("psm")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, offsets = byte_view(block.column("text"))
            forms = block.column("form").to_numpy(zero_copy_only=False).astype("U5")
            forms[np.diff(offsets) == 0] = "plain"
            forms[marker_starts(data, offsets)[0]] = "plain"
            draws = np.stack([block.column(c).to_numpy() for c in ("first", "second")], axis=1)
            lines, cuts = line_cuts(data, offsets, draws)
            plain = forms == "plain"
            counts = [code_points(data, a, b) for a, b in ((offsets[:-1], cuts[:, 0]), (cuts[:, 0], cuts[:, 1]))]
            yield pa.record_batch(
                [block.column("doc_id"), pa.array(lines), pa.array(forms), *(pa.array(c, mask=plain) for c in counts),
                 rearranged(data, offsets, cuts, forms)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    drawn = docs.select(
        F.col("doc_id").cast("long"), "text", form.alias("form"), draw(1, salt).alias("first"), draw(2, salt).alias("second")
    )
    return drawn.mapInArrow(rearrange, _OUTPUT)


def with_restored_text(outputs: DataFrame) -> DataFrame:
    """Outputs of :func:`fill_in_middle` with ``restored``, the text rebuilt from output and form."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "output"):
            forms = block.column("form").to_numpy(zero_copy_only=False).astype("U5")
            texts = restored(block.column("output"), forms)
            yield pa.record_batch([*block.columns, texts], names=[*block.schema.names, "restored"])

    return outputs.mapInArrow(restore, _OUTPUT + ", restored string")
