"""Mix the sources of a corpus to target weights and deal the mix out to shards.

Each source is cut into ``BLOCKS`` blocks of documents by hash. A source whose
target is r times its size gives every block floor(r) times. Blocks that fit
into the rest of its target, tried in a random order, are given once more, and
of one further block the documents that still fit. A splitting tree then halves the shards again
and again: at each node a multivariate hypergeometric draw decides how many of
the remaining blocks of each source go left. A shard draws its quotas from the
permuted blocks of each source, so shards are disjoint and exact, and shuffles
its documents locally.

The plan has a bounded number of rows per source and is broadcast. It depends
on the documents and the seed only, so reruns agree. A NULL text has no words;
NULL is a source of its own, ordered last. Repeated rows are documents of their
own that are taken alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.tables import stored

BLOCKS = 256
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight; what exceeds ``most`` times a source's size is shared again."""
    targets = [0.0] * len(sizes)
    open_, rest = list(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        share = {i: rest * weights[i] / total for i in open_}
        over = [i for i in open_ if share[i] > most * sizes[i]]
        for i in over or open_:
            targets[i] = most * sizes[i] if over else share[i]
        if not over:
            break
        open_ = [i for i in open_ if i not in over]
        rest = float(sum(sizes)) - sum(targets)
    return targets


def cyclic_targets(sizes: Sequence[int], cycle: Sequence[float] = (1, 2, 3)) -> list[float]:
    """Targets for weights that repeat along the ordered sources."""
    return capped_targets(sizes, [cycle[i % len(cycle)] for i in range(len(sizes))])


def tempered_targets(sizes: Sequence[int], power: float = 0.9, most: float = 3.0) -> list[float]:
    """Targets that grow as size to ``power``: the largest source is taken once, smaller ones up to ``most`` times."""
    largest = max(sizes, default=0)
    return [min(most * n, largest * (n / largest) ** power) if n else 0.0 for n in sizes]


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """How many blocks of each source go to each shard; shards get equal numbers of blocks."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(left, half, random) + split_quotas(quotas - left, shards - half, random)


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mix_sources(
    docs: DataFrame,
    targets: Callable[[Sequence[int]], list[float]] = cyclic_targets,
    shards: int = 64,
    seed: int = 11,
) -> DataFrame:
    """``docs`` with (source_size, target, shards): one entry in ``shards`` for each time a document is taken.

    Needs doc_id, text and source; the added columns replace ones of the same
    name. ``targets`` gives the words wanted from each source for their sizes.
    """
    block = F.pmod(_place(seed), F.lit(BLOCKS)).cast("int")
    order = F.xxhash64(F.lit(seed + 1), F.col("doc_id"))
    sizes = stored(
        docs.select("source", block.alias("block"), order.alias("order"), word_count("text").alias("size"))
    )
    words = sizes.groupBy("source", "block").agg(F.sum("size").alias("n")).collect()
    names = sorted({r["source"] for r in words}, key=lambda s: (s is None, s or ""))
    table = np.zeros((len(names), BLOCKS), np.int64)
    for r in words:
        table[names.index(r["source"]), r["block"]] = r["n"]
    totals = table.sum(axis=1)
    wanted = targets(totals.tolist())

    random = np.random.default_rng(seed)
    copies = np.zeros((len(names), BLOCKS), np.int64)
    last: list[tuple[str | None, int, float]] = []
    for s, (size, target) in enumerate(zip(totals.tolist(), wanted)):
        if not size:
            continue
        copies[s] = int(target // size)
        rest = target - copies[s, 0] * size
        taken = np.zeros(BLOCKS, bool)
        for b in random.permutation(BLOCKS).tolist():
            if table[s, b] <= rest:
                taken[b] = True
                rest -= table[s, b]
        copies[s] += taken
        if rest >= 1 and not taken.all():
            smallest = int(np.where(taken, totals[s], table[s]).argmin())
            last.append((names[s], smallest, float(rest)))
    cuts = _last_documents(sizes, last)

    # A block that is taken in part counts as one more block.
    partial = {(names.index(s), b): cuts[s] for s, b, _ in last if s in cuts}
    units = [
        np.concatenate([np.repeat(np.arange(BLOCKS), copies[s]), [b for t, b in partial if t == s]]).astype(int)
        for s in range(len(names))
    ]
    units = [random.permutation(u) for u in units]
    given: dict[tuple[int, int], list[int]] = {}
    used = np.zeros(len(names), np.int64)
    for shard, quota in enumerate(split_quotas(np.array([len(u) for u in units], np.int64), shards, random) if names else []):
        for s, n in enumerate(quota.tolist()):
            for b in units[s][used[s] : used[s] + n].tolist():
                given.setdefault((s, b), []).append(shard)
        used += quota
    plan = [
        (names[s], b, int(totals[s]), float(wanted[s]), given.get((s, b), []), partial.get((s, b)))
        for s in range(len(names))
        for b in range(BLOCKS)
    ]
    plan_table = docs.sparkSession.createDataFrame(
        plan, "_source string, _block int, _size long, _target double, _shards array<int>, _cut long"
    )
    # Beyond the cut of a block that is taken in part, its documents are taken once less.
    taken = F.when(
        F.col("_cut").isNotNull() & (order > F.col("_cut")), F.slice("_shards", F.lit(1), F.size("_shards") - 1)
    ).otherwise(F.col("_shards"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("source_size", "target", "shards")]
    same = F.col("source").eqNullSafe(F.col("_source")) & (block == F.col("_block"))
    return docs.join(F.broadcast(plan_table), same, "left").select(
        *kept, F.col("_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("shards")
    )


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _last_documents(sizes: DataFrame, last: list[tuple[str | None, int, float]]) -> dict[str | None, int]:
    """For each source's last block, the place up to which its documents fit best into the rest."""
    if not last:
        return {}
    rest = sizes.sparkSession.createDataFrame(last, "_source string, _block int, _rest double")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    running = Window.partitionBy("source").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    fit = (
        sizes.join(F.broadcast(rest), same)
        .withColumn("total", F.sum("size").over(running))
        .where(F.col("total") - F.col("size") / 2 <= F.col("_rest"))
    )
    return {r["source"]: r["cut"] for r in fit.groupBy("source").agg(F.max("order").alias("cut")).collect()}


def shuffled_copies(mixed: DataFrame, seed: int = 11) -> DataFrame:
    """A row for each time a document is taken, dealt out by shard and shuffled within it."""
    copies = mixed.select("*", F.posexplode("shards").alias("copy", "shard")).drop("shards")
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy"))
