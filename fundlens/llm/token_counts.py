"""Count the tokens of every document without encoding the documents.

Texts are cut into pre-tokens. Each distinct pre-token is encoded once for the
whole corpus; its number of tokens is joined to the frequencies of pre-tokens
per document and summed. Frequencies travel as packed lists, one per pre-token
and block of documents, and no token ids are kept.

A NULL text is empty and has no tokens. Rows that share a doc_id count as one
document, whose sizes add up. Rows with a NULL id are one row, whose number of
tokens is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.blocks import byte_view, text_blocks
from fundlens.llm.pretokens import encode, pretokens

BLOCK_BYTES = 32 << 20


def packed_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pretoken, first, width, places): where each pre-token of a block occurs, and how often.

    ``places`` alternates between the step from the last document's id to the
    next, beginning at ``first``, and the frequency there, as integers of ``width`` bytes.
    """
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        pieces, offsets = pretokens(block.column("text"))
        if not len(pieces):
            continue
        coded = pieces.dictionary_encode()
        code = coded.indices.to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(block.num_rows), np.diff(offsets))
        pair, count = np.unique(code << 32 | doc, return_counts=True)
        code, doc = pair >> 32, block.column("doc_id").to_numpy()[pair & 0xFFFFFFFF]
        begins = np.flatnonzero(np.diff(code, prepend=-1))
        places = np.stack([np.diff(doc, prepend=0), count], axis=1)
        places[begins, 0] = 0
        width = next(w for w in (2, 4, 8) if w == 8 or np.abs(places).max() < 1 << (8 * w - 1))
        lists = np.append(begins, len(code)).astype(np.int64) * 2 * width
        data = pa.py_buffer(places.astype(f"<i{width}").tobytes())
        yield pa.record_batch(
            [
                coded.dictionary.cast(pa.binary()),
                pa.array(doc[begins]),
                pa.array(np.full(len(begins), width, np.int32)),
                pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(lists), data]).cast(pa.binary()),
            ],
            names=["pretoken", "first", "width", "places"],
        )


def summed(batch: pa.RecordBatch, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(doc_id, b, t): tokens per document from packed frequencies and the size of their pre-tokens."""
    widths, first = (batch.column(c).to_numpy() for c in ("width", "first"))
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        data, offsets = byte_view(batch.column("places").take(pa.array(rows)))
        places = data.view(f"<i{width}").reshape(-1, 2).astype(np.int64)
        begins, counts = offsets[:-1] // (2 * width), np.diff(offsets) // (2 * width)
        item = np.repeat(rows, counts)
        steps = np.cumsum(places[:, 0])
        doc = first[item] + steps - np.repeat(steps[begins], counts)
        ids, at = np.unique(doc, return_inverse=True)
        tokens = np.zeros(len(ids), np.int64)
        np.add.at(tokens, at, places[:, 1] * size[item])
        yield pa.record_batch(
            [pa.array(ids), pa.array(np.zeros(len(ids), np.int64)), pa.array(tokens)], names=["doc_id", "b", "t"]
        )


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) with the tokenizer stored in the JSON file ``tokenizer``.

    ``docs`` has doc_id (long) and text. Special strings inside texts are
    handled as the tokenizer's default does.
    """

    def tokens_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_size = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = batch.column("pretoken").dictionary_encode()
            # Equal pre-tokens lie side by side, so only a batch's first can be known from the one before.
            known = coded.dictionary[0].as_py() == last
            sizes = [last_size] * known + [len(ids) for ids in encode(tokenizer, coded.dictionary.slice(int(known)))]
            last, last_size = coded.dictionary[-1].as_py(), sizes[-1]
            yield from summed(batch, np.array(sizes, np.int64)[coded.indices.to_numpy()])

    tokens = (
        docs.where("doc_id is not null")
        .select("doc_id", "text")
        .mapInArrow(packed_frequencies, "pretoken binary, first long, width int, places binary")
        .repartition("pretoken")
        .sortWithinPartitions("pretoken")
        .mapInArrow(tokens_of_documents, "doc_id long, b long, t long")
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    every = docs.select("doc_id", size.alias("b"), F.expr("if(doc_id is null, null, 0L)").alias("t"))
    return every.unionByName(tokens).groupBy("doc_id").agg(F.sum("b").alias("n_bytes"), F.sum("t").alias("n_tokens"))
