"""Group near-duplicate embeddings with a pivot-permutation index.

A bounded sample of the vectors of each length serves as their pivots. Of sampled vectors that lie
close together only one becomes a pivot: a crowd of near copies would else hold
many almost equal pivots, of which its members rarely share any. Each vector is
described by its nearest pivots in order of their distance and stands in the
inverted list of each of them. Two vectors are candidates if they share at least
``shared`` pivots, or all if there are fewer; the cosine of candidates is then
verified in double precision. A pair counts in one list only, that of the lowest
pivot it shares.

Equal vectors are merged before. A long list is cut into slices that meet in
pairs, so no task holds more than two slices, and a list passes on sums and one
link per vector instead of pairs.

Vectors that are NULL, zero, or hold NULL or non-finite components link with
nothing, nor do vectors of different length. Rows with a NULL id link with
nothing either; a repeated row counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.blocks import key_blocks, spread, star_forest
from fundlens.llm.vectors import all_finite, by_length, packed, unpacked
from fundlens.operators.components import components_of_links
from fundlens.sources.tables import stored

TILE = 512


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row at length 1; scaled before, so that no square leaves the range of doubles."""
    scaled = matrix / np.abs(matrix).max(axis=1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each vector, nearest first, by cosine."""
    score = vectors @ pivots.T
    prefix = min(prefix, len(pivots))
    top = np.argpartition(-score, prefix - 1, axis=1)[:, :prefix]
    order = np.argsort(-np.take_along_axis(score, top, 1), axis=1, kind="stable")
    return np.take_along_axis(top, order, 1)


def spaced(points: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors that have no earlier chosen one within ``cosine``."""
    close = points @ points.T >= cosine
    free = np.ones(len(points), bool)
    for i in range(len(points)):
        if free[i]:
            free[i + 1 :] &= ~close[i, i + 1 :]
    return points[free]


def meet_first(left: np.ndarray, right: np.ndarray, pivot: int, shared: int) -> np.ndarray:
    """Whether each of ``left`` shares enough pivots with each of ``right``, ``pivot`` being the lowest.

    Rows are bit sets that all hold ``pivot``.
    """
    own, bit = divmod(pivot, 64)
    lower = np.zeros((len(left), len(right)), np.uint64)
    count = np.zeros(lower.shape, np.uint16)
    for word in range(left.shape[1]):
        both = left[:, word, None] & right[None, :, word]
        if word >= own:
            count += np.bitwise_count(both)
        if word <= own:
            lower |= both & np.uint64((1 << bit) - 1) if word == own else both
    return (count >= shared) & (lower == 0)


def near_in_list(
    pivot: int, a: tuple, b: tuple, same: bool, shared: int, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i in a, j in b) of verified pairs that belong to this pivot's list."""
    (left, left_sets), (right, right_sets) = a, b
    for start in range(0, len(left), TILE):
        tile = slice(start, start + TILE)
        chosen = meet_first(left_sets[tile], right_sets, pivot, shared)
        if same:
            chosen = np.triu(chosen, start + 1)
        if np.count_nonzero(chosen) * 16 > chosen.size:
            # Copying both vectors of so many pairs would take far more memory than all products.
            i, j = np.nonzero(chosen & (left[tile] @ right.T >= cosine))
            yield i + start, j
        else:
            i, j = np.nonzero(chosen)
            near = np.einsum("ij,ij->i", left[i + start], right[j]) >= cosine
            yield i[near] + start, j[near]


def join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Make each linked pair of positions i-j one group; ``root`` has the smallest position of each group."""
    while True:
        ends = root[i], root[j]
        apart = ends[0] != ends[1]
        if not apart.any():
            return
        i, j, low, high = i[apart], j[apart], np.minimum(*ends)[apart], np.maximum(*ends)[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    pivots: int = 512,
    prefix: int = 10,
    shared: int = 2,
    slice_rows: int = 4096,
) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of ``vectors`` (vec_id long, embedding array).

    ``n_links`` counts the other vectors within ``cosine``; ``component_id`` is the
    smallest vec_id reachable over such links. ``pivots`` bounds the sample of each length.
    """
    rows = vectors.select("vec_id", "embedding")
    sound = all_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    classes = stored(
        rows.where(sound).distinct().groupBy("embedding").agg(
            F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("size")
        )
    )
    turn = Window.partitionBy("width").orderBy(F.xxhash64("first"), "first")
    sample = (
        classes.select("first", "embedding", F.size("embedding").alias("width"))
        .withColumn("turn", F.row_number().over(turn))
        .where(F.col("turn") <= pivots)
        .select("width", "turn", "embedding")
        .collect()
    )
    points = {
        width: spaced(unit_rows(np.array([r["embedding"] for r in same], np.float64)), 2 * cosine - 1)
        for width, same in groupby(sorted(sample), lambda r: r["width"])
    }
    enough = {width: min(shared, len(p)) for width, p in points.items()}
    # The lists of all pivots are numbered through, those of one length from its first number on.
    *numbers, n_lists = np.cumsum([0, *map(len, points.values())]).tolist()
    first_list = dict(zip(points, numbers))

    def described(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for at, matrix in by_length(batch.column("embedding")):
            unit = unit_rows(matrix)
            yield at, unit, nearest_pivots(unit, points[unit.shape[1]], prefix)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = np.zeros(n_lists, np.int64)
            for _, unit, nearest in described(batch):
                lists += np.bincount(nearest.ravel() + first_list[unit.shape[1]], minlength=n_lists)
            yield pa.record_batch([pa.array(np.arange(n_lists)), pa.array(lists)], names=["list", "n"])

    counted = classes.mapInArrow(lengths, "list long, n long").groupBy("list").agg(F.sum("n").alias("n"))
    slices = np.ones(n_lists, np.int64)
    for r in counted.collect():
        slices[r["list"]] = max(1, -(-r["n"] // slice_rows))

    def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size = (batch.column(c).to_numpy() for c in ("first", "size"))
            for at, unit, nearest in described(batch):
                sets = np.zeros((len(at), -(-len(points[unit.shape[1]]) // 64)), np.uint64)
                for step in range(nearest.shape[1]):
                    bit = np.uint64(1) << (nearest[:, step] % 64).astype(np.uint64)
                    sets[np.arange(len(at)), nearest[:, step] // 64] |= bit
                row, step = spread(np.full(len(at), nearest.shape[1]))
                pivot = nearest[row, step] + first_list[unit.shape[1]]
                own = first[at[row]] % slices[pivot]
                entry, other = spread(slices[pivot])
                row, pivot, own = row[entry], pivot[entry], own[entry]
                cell = (pivot << 40) + (np.minimum(own, other) << 20) + np.maximum(own, other)
                for part in range(0, len(row), 20_000):
                    cut = slice(part, part + 20_000)
                    yield pa.record_batch(
                        [pa.array(cell[cut]), pa.array(own[cut]), pa.array(first[at[row[cut]]]),
                         pa.array(size[at[row[cut]]]), packed(unit[row[cut]]), packed(sets[row[cut]])],
                        names=["cell", "own", "first", "size", "vector", "sets"],
                    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_blocks(batches, "cell"):
            cells = block.column("cell").to_numpy()
            edges = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1))
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                yield from links_of_cell(int(cells[begin]), block.slice(begin, end - begin))

    def links_of_cell(cell: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        first, size, own = (table.column(c).to_numpy() for c in ("first", "size", "own"))
        ((_, sets),) = unpacked(table.column("sets"), "<u8")
        low, high = cell >> 20 & 0xFFFFF, cell & 0xFFFFF
        degree, group = np.zeros(len(first), np.int64), np.arange(len(first))
        for at, matrix in unpacked(table.column("vector")):
            one, two = np.flatnonzero(own[at] == low), np.flatnonzero(own[at] == high)
            sides = [(matrix[x], sets[at[x]]) for x in (one, two)]
            width = matrix.shape[1]
            pivot = (cell >> 40) - first_list[width]
            for i, j in near_in_list(pivot, *sides, low == high, enough[width], cosine):
                i, j = at[one[i]], at[two[j]]
                np.add.at(degree, i, size[j])
                np.add.at(degree, j, size[i])
                join_groups(group, i, j)
        found = np.flatnonzero(degree)
        if len(found):
            node, root = star_forest(first[found], first[group[found]])
            ids = np.concatenate([first[found], node])
            sums = np.concatenate([degree[found], np.zeros(len(node), np.int64)])
            yield pa.record_batch(
                [pa.array(ids), pa.array(sums), pa.array(np.concatenate([first[found], root]))],
                names=["first", "links", "root"],
            )

    found = stored(
        classes.mapInArrow(
            to_lists, "cell long, own long, first long, size long, vector binary, sets binary"
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(links, "first long, links long, root long")
    )
    degrees = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = components_of_links(found.where("first <> root"), "first", "root")
    named = (
        classes.join(degrees, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "embedding",
            (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    linked = F.col("links").isNotNull() & F.col("vec_id").isNotNull()
    return rows.join(named, "embedding", "left").select(
        "vec_id",
        F.when(linked, F.col("links")).otherwise(0).alias("n_links"),
        F.when(linked, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    )
