"""Pack tokenized documents into training sequences of fixed capacity by harmonic classes.

A piece of length n belongs to class k = capacity // n, the largest number of
such pieces that always fits into a sequence. Every sequence of class k takes k
pieces, so workers fill sequences independently: a piece's number within its
class gives its sequence. Documents are cut so that most pieces have a class's
full length capacity // k, which leaves next to no padding.

Each class ends with at most one sequence that isn't full. These, a bounded
number, are merged at the end.

A NULL text is empty; each document ends with the end token, so it has at least
one. Repeated rows and rows with a NULL id are packed as documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.blocks import spread, text_blocks
from fundlens.llm.pretokens import encode_again, pretokens
from fundlens.sources.tables import stored

BLOCK_BYTES = 4 << 20


def cut_lengths(size: int, capacity: int, cuts: int = 3) -> list[int]:
    """Piece lengths of a document: full sequences, then up to ``cuts`` full class lengths, then the rest."""
    lengths = [capacity] * (size // capacity)
    rest = size % capacity
    for _ in range(cuts):
        if not rest:
            return lengths
        full = capacity // -(-capacity // rest)
        lengths.append(full)
        rest -= full
    return lengths + [rest] * (rest > 0)


def merge_last_sequences(fills: dict[int, int], capacity: int) -> dict[int, tuple[int, int]]:
    """For each class with a sequence that isn't full: (sequence it goes to, tokens before it there)."""
    free: list[int] = []
    place = {}
    for k in sorted(fills, key=lambda k: (-fills[k], k)):
        into = next((i for i, left in enumerate(free) if left >= fills[k]), len(free))
        if into == len(free):
            free.append(capacity)
        place[k] = (into, capacity - free[into])
        free[into] -= fills[k]
    return place


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_token: int, keep_ids: bool) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids) for each piece of each document.

    Each distinct pre-token of a block of documents is encoded once, and common ones once in a worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            pieces, offsets = pretokens(block.column("text"), at_marks=True)
            coded = pieces.dictionary_encode()
            code = coded.indices.to_numpy()
            sizes, flat = encode_again(tokenizer, coded.dictionary)
            first = np.cumsum(sizes) - sizes
            ends = np.append(0, np.cumsum(sizes[code]))[offsets]
            doc_ids = block.column("doc_id")
            out = []
            for row in range(block.num_rows):
                part = code[offsets[row] : offsets[row + 1]]
                item, step = spread(sizes[part])
                tokens = np.append(flat[first[part][item] + step], np.uint32(end_token)).astype("<u4")
                start = 0
                for length in cut_lengths(int(ends[row + 1] - ends[row]) + 1, capacity):
                    data = tokens[start : start + length].tobytes()
                    out.append((row, start, length, zlib.crc32(data), len(tokens), data if keep_ids else None))
                    start += length
            row, start, length, check, total, data = zip(*out)
            yield pa.record_batch(
                [doc_ids.take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, check, total)),
                 pa.array(data, pa.binary())],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_token: int = 2,
    keep_ids: bool = True,
    group_rows: int = 50_000,
) -> DataFrame:
    """One row per piece: where it comes from, and its sequence_id and offset there.

    ``docs`` has doc_id (long) and text. ``ids`` has the piece's token ids as
    little-endian unsigned 32-bit integers, or NULL without ``keep_ids``.
    """
    pieces = stored(
        tokenized_pieces(docs, tokenizer, capacity, end_token, keep_ids)
        .withColumn("class", F.floor(F.lit(capacity) / F.col("length")).cast("int"))
        .withColumn("piece", F.monotonically_increasing_id())
    )
    # Places are found without the token ids, which are joined once at the end.
    # Pieces are numbered within groups of bounded size, then groups one after the other.
    groups = max(1, -(-pieces.count() // group_rows))
    dealt = pieces.drop("ids").withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    sizes = dealt.groupBy("class", "group").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("class").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("class", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("class", "group").orderBy("piece")
    numbered = dealt.withColumn("number", F.row_number().over(within) - 1).join(before, ["class", "group"])
    bins = numbered.select(
        *[c for c in pieces.columns if c != "ids"],
        F.floor((F.col("number") + F.col("before")) / F.col("class")).alias("bin"),
        (F.col("number") + F.col("before")).alias("index"),
    )
    in_bin = Window.partitionBy("class", "bin").orderBy("index").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("offset", F.coalesce(F.sum("length").over(in_bin), F.lit(0)))

    # At most one row per class, and a capacity c has fewer than 2 * sqrt(c) classes.
    totals = {r["class"]: r["n"] for r in sizes.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    last = [F.lit(False)] + [(F.col("class") == k) & (F.col("bin") == n // k) for k, n in totals.items() if n % k]
    open_bins = bins.where(F.exists(F.array(*last), lambda x: x)).groupBy("class").agg(F.sum("length").alias("fill"))
    merged = merge_last_sequences({r["class"]: r["fill"] for r in open_bins.collect()}, capacity)
    plan, first = [], 0
    for k, n in sorted(totals.items()):
        plan.append((k, first, n // k, *merged.get(k, (0, 0))))
        first += n // k
    table = docs.sparkSession.createDataFrame(plan or [(0, 0, 0, 0, 0)], "class int, first long, full long, into long, shift long")
    whole = F.col("bin") < F.col("full")
    found = placed.join(F.broadcast(table), "class").select(
        "piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.when(whole, F.col("first") + F.col("bin")).otherwise(F.lit(first) + F.col("into")).alias("sequence_id"),
        F.when(whole, F.col("offset")).otherwise(F.col("offset") + F.col("shift")).alias("offset"),
    )
    if keep_ids:
        return found.join(pieces.select("piece", "ids"), "piece").drop("piece")
    return found.drop("piece").withColumn("ids", F.lit(None).cast("binary"))
