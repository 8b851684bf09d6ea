"""Exact top-k search by inner product with a uniform threshold in three phases.

Every vector is cut into ``parts`` groups of components, and each group of a
block of vectors is one list of local scores. The total score of a vector is
the sum of its local scores.

1. Each list gives its best ``k`` entries for a query. The ``k``-th best total
   among them, over all blocks, is a cutoff that the true answer can't fall below.
2. The cutoff travels with the queries. A total that reaches it has a local
   score of at least its ``parts``-th share, so the lists collect just these.
3. The total of what was collected is resolved exactly, and the best are kept.

Queries and candidates meet in blocks of bounded size, so neither is broadcast.
Components are floor(scale * x) as 64-bit integers. Vectors that are NULL,
empty, or hold NULL or non-finite components take no part; vectors of different
length don't meet. Rows with a NULL id take no part; a repeated row counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.blocks import key_blocks
from fundlens.llm.vectors import all_finite, packed, unpacked, by_length

LEAST = -(1 << 63)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; through doubles where these hold every sum."""
    top = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if top * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _in_blocks(rows: DataFrame, block_rows: int, out: str) -> tuple[DataFrame, int]:
    """(block, ids, cutoffs, width, matrix): rows packed about ``block_rows`` to a block, and the number of blocks."""
    blocks = max(1, -(-rows.count() // block_rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_blocks(batches, "block", 1 << 20):
            keys = table.column("block").to_numpy()
            edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                part = table.slice(begin, end - begin)
                ids, cutoff = (part.column(c).to_numpy() for c in ("id", "cutoff"))
                for at, matrix in unpacked(part.column("vector"), "<i8"):
                    # Rows with one id are in one block, so repeated ones are found here.
                    if len(np.unique(ids[at])) < len(at):
                        _, once = np.unique(np.column_stack([ids[at], matrix]), axis=0, return_index=True)
                        at, matrix = at[once], matrix[once]
                    yield pa.record_batch(
                        [pa.array([int(keys[begin])]), pa.array([ids[at].tobytes()]),
                         pa.array([cutoff[at].tobytes()]), pa.array([matrix.shape[1]]), pa.array([matrix.tobytes()])],
                        names=["block", "ids", "cutoffs", "width", "matrix"],
                    )

    packed_rows = (
        rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(pack, "block long, ids binary, cutoffs binary, width long, matrix binary")
    )
    return packed_rows.select(*[F.col(c).alias(f"{out}_{c}") for c in packed_rows.columns]), blocks


def _best(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    parts: int = 2,
    block_rows: int = 4096,
    query_rows: int = 512,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query, ties to the smaller id.

    ``vectors`` has vec_id (long) and embedding; ``is_query`` chooses the queries among its rows.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("vec_id"), batch.column("wanted")
            for at, matrix in by_length(batch.column("embedding")):
                whole = np.floor(np.clip(matrix * scale, -(2.0**63), 2.0**63 - 1024)).astype(np.int64)
                where = pa.array(at)
                yield pa.record_batch(
                    [ids.take(where), wanted.take(where), pa.array(np.full(len(at), LEAST)), packed(whole)],
                    names=["id", "wanted", "cutoff", "vector"],
                )

    rows = (
        vectors.where(all_finite("embedding") & F.col("vec_id").isNotNull())
        .select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("wanted"))
        .mapInArrow(scaled, "id long, wanted boolean, cutoff long, vector binary")
    )
    candidates, blocks = _in_blocks(rows, block_rows, "c")
    queries = rows.where("wanted")

    def meetings(asked: DataFrame) -> DataFrame:
        packed_queries, _ = _in_blocks(asked, query_rows, "q")
        everywhere = packed_queries.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        # Spark's size estimate leaves out that the queries are repeated for every block, and would broadcast them.
        return everywhere.hint("merge").join(candidates, "c_block").where("q_width = c_width")

    def scores(collect: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.select(["q_ids", "q_cutoffs", "q_matrix", "c_ids", "c_matrix", "q_width"]).to_pylist():
                    ids, cutoff, others = (np.frombuffer(r[c], np.int64) for c in ("q_ids", "q_cutoffs", "c_ids"))
                    query, point = (np.frombuffer(r[c], np.int64).reshape(-1, r["q_width"]) for c in ("q_matrix", "c_matrix"))
                    yield from meet(ids, cutoff, query, others, point, collect)

        return run

    def meet(ids, cutoff, query, others, point, collect) -> Iterator[pa.RecordBatch]:
        cuts = np.array_split(np.arange(query.shape[1]), parts)
        local = [inner_products(query[:, c], point[:, c]) for c in cuts]
        itself = ids[:, None] == others[None, :]
        chosen = np.zeros(itself.shape, bool)
        for score in local:
            if collect:
                chosen |= score >= ((cutoff + parts - 1) // parts)[:, None]
            else:
                top = min(k + 1, score.shape[1])
                best = np.argpartition(-score, top - 1, axis=1)[:, :top]
                np.put_along_axis(chosen, best, True, axis=1)
        i, j = np.nonzero(chosen & ~itself)
        total = sum(score[i, j] for score in local)
        keep = total >= cutoff[i]
        i, j, total = i[keep], j[keep], total[keep]
        order = np.lexsort([others[j], -total, i])
        i, j, total = i[order], j[order], total[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        i, j, total = i[place < k], j[place < k], total[place < k]
        yield pa.record_batch(
            [pa.array(ids[i]), pa.array(others[j]), pa.array(total)], names=["query_id", "vec_id", "score"]
        )

    schema = "query_id long, vec_id long, score long"
    first = _best(meetings(queries).mapInArrow(scores(False), schema), k)
    cutoffs = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("found"))
    sure = queries.join(cutoffs, "id", "left").select(
        "id", "wanted", F.coalesce("found", "cutoff").alias("cutoff"), "vector"
    )
    best = _best(meetings(sure).mapInArrow(scores(True), schema), k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
