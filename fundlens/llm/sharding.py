"""Deal a corpus out to shards of near equal size by histogram sort.

Documents are ordered by a key: a hash of the text, then one of the id and text.
A boundary between two shards is a key below which the right number of bytes
lies. It is found in rounds. Each round counts the exact bytes in finer cells of
the key space, in every partition and then over all, and only in those cells
that a boundary still has to pass through. It ends when each boundary is as close as wanted.
Only then do the documents move, once, straight to their place.

Equal texts lie side by side, so copies share a shard unless a boundary cannot
be met without parting them. A hot text is thereby split like any other.

A shard is written in parts of bounded size, so no task holds a whole shard. A
document's slot counts on through the parts. Size is the text's UTF-8 bytes plus
``OVERHEAD``; a NULL text has none, and a NULL id counts as a value. Rows that
agree in id and text have equal keys and stay in one part. A document larger
than a shard should be leaves its neighbours smaller, or empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.sources.tables import stored

OVERHEAD = 8
KEY_BITS = 60
ROUND_BITS = 10


def document_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD


def document_key() -> Column:
    """The place of a document in the order: 30 bits from its text, then 30 from its id and text."""
    half = KEY_BITS // 2
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - half)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 64 - half), half).bitwiseOR(own)


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.005) -> list[int]:
    """The first key of every shard but the first, for rows of (key, size).

    Each boundary has the wanted number of bytes below it, but for ``tolerance``
    times the size of a shard; where a single key prevents that, it is the
    nearest possible one.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    best = [(total + 1.0, 0)] * len(goals)
    # For each open boundary: the cell it passes through and the bytes below that cell.
    cells = dict.fromkeys(range(len(goals)), (0, 0))
    bits = 0
    while cells and total and bits < KEY_BITS:
        inside = F.shiftrightunsigned("key", KEY_BITS - bits).isin(sorted({c for c, _ in cells.values()}))
        bits += ROUND_BITS
        cell = F.shiftrightunsigned("key", KEY_BITS - bits)
        counts: dict[int, list[tuple[int, int, int]]] = {}
        rows = keys.where(inside).groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        # At most 2 ** ROUND_BITS rows for each boundary.
        for r in sorted(rows.collect()):
            counts.setdefault(r["cell"] >> ROUND_BITS, []).append((r["cell"], r["size"], r["n"]))
        for i, (parent, below) in list(cells.items()):
            for cell_id, size, n in counts[parent]:
                if below + size >= goals[i]:
                    break
                below += size
            edges = [(abs(below - goals[i]), cell_id), (abs(below + size - goals[i]), cell_id + 1)]
            best[i] = min(best[i], *((error, edge << KEY_BITS - bits) for error, edge in edges))
            cells[i] = (cell_id, below)
            if n == 1 or best[i][0] <= tolerance * total / shards:
                del cells[i]
    return sorted(key for _, key in best)


def position(key: Column, splitters: Sequence[int]) -> Column:
    """How many splitters are at or below the key."""
    edges = F.array(*[F.lit(s).cast("long") for s in splitters]) if splitters else F.array().cast("array<long>")
    return F.size(F.filter(edges, lambda s: s <= key))


def shard_documents(docs: DataFrame, shards: int, part_bytes: int = 128 << 20) -> DataFrame:
    """Every row of ``docs`` as (doc_id, text, size, shard, slot, rest), dealt out by shard.

    Needs doc_id and text. Other columns come back in the struct ``rest``, so
    their names never clash. Slots count from 0 in each shard. Shards consist of
    parts of about ``part_bytes``, one for each partition of the result.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.lit(None).cast("struct<none:int>")
    keys = stored(docs.select(document_key().alias("key"), document_size().alias("size")))
    splitters = find_splitters(keys, shards)
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * part_bytes)))
    part = lambda key: (position(key, splitters) * parts + F.pmod(F.xxhash64(key), F.lit(parts))).cast("int")

    # One row for each partition of the result.
    filled = keys.groupBy(part(F.col("key")).alias("part")).agg(F.count("*").alias("n")).collect()
    sizes = {r["part"]: r["n"] for r in filled}
    before = []
    for i in range(shards * parts):
        before.append(0 if i % parts == 0 else before[-1] + sizes.get(i - 1, 0))
    places = docs.sparkSession.createDataFrame(list(enumerate(before)), "_part int, _before long")

    dealt = docs.select("doc_id", "text", rest.alias("rest"), document_key().alias("_key"))
    dealt = dealt.withColumn("_part", part(F.col("_key"))).join(F.broadcast(places), "_part")
    dealt = dealt.repartitionById(shards * parts, "_part").sortWithinPartitions("_key", "doc_id", "text")
    # The lower 33 bits of this id number the rows of a partition.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.select(
        "doc_id", "text", document_size().alias("size"), F.floor(F.col("_part") / parts).cast("int").alias("shard"),
        (F.col("_before") + number).alias("slot"), "rest",
    )
