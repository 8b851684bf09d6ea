"""Remove word passages that already occur in an earlier document.

Windows of ``window`` consecutive words are compared over the whole corpus with
the super-k-mer partitioning known from genome assembly: consecutive windows
that share a minimiser travel as one packed string to the minimiser's bucket,
where sorting brings equal windows together (see :mod:`fundlens.llm.passages`).
A window that also starts in a document with a smaller id is a repeat, and
every word under a repeat goes. Windows are judged on the input, not on what
is left of it.

Words are what stands between ASCII white space. A NULL or blank text has no
words. Texts shorter than the window lose nothing, nor does a row with a NULL
id. Repeated rows with one id never match each other; each row with that id
loses the words that the id's documents lose, except that a copy of an earlier
document goes alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.blocks import byte_view, range_hashes, spread, window_starts
from fundlens.llm.passages import covered, repeated_passages, with_copies_marked, with_spans, word_units


def equal_windows(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, begins): ``starts[order]`` has equal windows side by side, each group from a begin on.

    Windows are sorted by hash; neighbours are then compared word by word, and
    windows are sorted by the words themselves if two different ones share a hash.
    """
    keys = range_hashes(words, starts, starts + window)
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    left, right = starts[order[same]], starts[order[same + 1]]
    if any((words[left + i] != words[right + i]).any() for i in range(window)):
        grid = words[starts[:, None] + np.arange(window)]
        _, keys = np.unique(grid, axis=0, return_inverse=True)
        keys = keys.ravel()
        order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return order, np.flatnonzero(new)


def repeated_spans(table: pa.Table, window: int) -> pa.RecordBatch:
    """(doc_id, begin, end) of the words whose window starts in an earlier document too."""
    data, where = byte_view(table.column("passage"))
    at = np.concatenate([[0], np.flatnonzero(data == 32) + 1]).astype(np.int64)
    offsets = np.searchsorted(at, where)
    buffers = [None, pa.py_buffer(at), pa.py_buffer(data.tobytes())]
    words = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, buffers)
    words = words.dictionary_encode().indices.to_numpy()

    lists = table.column("docs").combine_chunks()
    docs = lists.flatten().to_numpy()
    begins = table.column("starts").combine_chunks().flatten().to_numpy().astype(np.int64)
    counts = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(counts)), counts)
    earliest = np.minimum.reduceat(docs, np.cumsum(counts) - counts)

    starts = window_starts(offsets, window)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    order, groups = equal_windows(words, starts, window)
    first = np.minimum.reduceat(earliest[owner[order]], groups)
    smallest = np.empty(len(order), np.int64)
    smallest[order] = np.repeat(first, np.diff(np.append(groups, len(order))))

    # All documents of a string but its first repeat that first one from end to end.
    later = docs > earliest[row]
    whole = np.diff(offsets)[row[later]]
    # The first one repeats what another string's documents have before it.
    hit = np.flatnonzero(smallest < earliest[owner])
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) != 1) | (owner[hit][1:] != owner[hit][:-1])
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(hit)))
    begin = starts[hit[runs]] - offsets[owner[hit[runs]]]
    of = owner[hit[runs]]
    lead = np.flatnonzero(~later)
    low, high = np.searchsorted(row[lead], of), np.searchsorted(row[lead], of, side="right")
    run, step = spread(high - low)
    entry = lead[low[run] + step]
    begin_all = np.concatenate([begins[later], begins[entry] + begin[run]])
    end_all = np.concatenate(
        [begins[later] + whole, begins[entry] + begin[run] + lengths[run] - 1 + window]
    )
    ids = np.concatenate([docs[later], docs[entry]])
    return pa.record_batch(
        [pa.array(ids), pa.array(begin_all, pa.int32()), pa.array(end_all, pa.int32())],
        names=["doc_id", "begin", "end"],
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 4) -> DataFrame:
    """``docs`` with (kept_text, n_words, n_removed, kept_sha256) for each row.

    Needs doc_id (long) and text; other columns come back in the struct ``rest``,
    so their names never clash. ``kept_text`` is the text itself if nothing was
    removed, else the words that stay, joined by one space; ``kept_sha256`` is
    always that of the joined words.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("struct<none:int>")
    rows = with_copies_marked(docs.select("doc_id", "text", rest.alias("rest")))
    spans = repeated_passages(
        rows,
        lambda texts: word_units(texts, gram),
        window,
        gram,
        lambda table: iter([repeated_spans(table, window)]),
        "doc_id long, begin int, end int",
    )
    out = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("kept_text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_sha256", T.StringType()),
            rows.schema["rest"],
        ]
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone, digest = [], [], [], []
            columns = (batch.column(c) for c in ("text", "begins", "ends"))
            for text, begin, end in zip(*columns):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if begin.is_valid and len(words) >= window:
                    out_of = covered(len(words), *(x.values.to_numpy() for x in (begin, end)))
                    words = [words[i] for i in np.flatnonzero(~out_of).tolist()]
                gone.append(total[-1] - len(words))
                joined = b" ".join(words)
                kept.append(joined.decode() if gone[-1] else text.as_py())
                digest.append(hashlib.sha256(joined).hexdigest())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                 pa.array(gone, pa.int64()), pa.array(digest, pa.string()), batch.column("rest")],
                names=out.names,
            )

    return with_spans(rows, spans).mapInArrow(keep, out)
