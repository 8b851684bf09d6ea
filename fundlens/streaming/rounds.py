"""Structured Streaming jobs over arriving round lines.

Round lines arrive as new files in a folder (in file order, batches of any
size); companies and the category mapping are static. Every job keeps its
progress in a checkpoint folder, so a restart after a stop resumes at the
first unfinished micro-batch: file sinks commit each batch exactly once, and
jobs writing through ``foreachBatch`` publish each batch once under its id, so a
replayed batch neither loses nor repeats a line's contribution. They write to a
:class:`~fundlens.sources.versions.TableStore`, where readers always find complete tables.

Stateful parts are streaming aggregations in Spark's state store: running totals
keep one row per group, de-duplication one line per round id seen. The latter grows
with the input, so it is kept on the executors' disks (see :func:`state_on_disk`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions.text import (
    is_unparsable_amount,
    normalize_key,
    normalize_round_type,
    parse_amount,
)
from fundlens.options import DEFAULT, AnalysisOptions
from fundlens.sources.delimited import LATIN_1
from fundlens.plans import flagship, stages
from fundlens.sources.versions import TableStore

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RAW_ROUND_SCHEMA = T.StructType(
    [T.StructField("src_order", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in stages.INVESTMENT_COLUMNS
        if c != "src_order"
    ]
)


def read_round_stream(
    spark: SparkSession,
    feed_path: str,
    schema: T.StructType = RAW_ROUND_SCHEMA,
    files_per_batch: int | None = 1,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Round lines arriving as files in ``feed_path``, oldest file first.

    ``file_format='csv'`` reads comma-separated ISO-8859-1 files with a header
    line; the header must name the schema's columns (it is checked, not
    assumed by position).
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(
            header="true", sep=",", encoding=LATIN_1, quote='"', escape='"', enforceSchema="false"
        )
    if options:
        reader = reader.options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(feed_path)


def store_company_dimension(
    companies: DataFrame,
    mapping: DataFrame,
    path: str,
    options: AnalysisOptions = DEFAULT,
    buckets: int | None = None,
) -> DataFrame:
    """Clean, de-duplicate and map the companies once and store them, bucketed by key.

    Every micro-batch joins against the stored table, so the de-duplication
    and the mapping lookup are not recomputed per batch. The table is
    bucketed on the company key (``buckets`` defaults to the session's
    shuffle partitions), so a batch's join shuffles only the batch's own
    rows and reads the dimension bucket by bucket, without shuffling it.
    """
    spark = companies.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = "fundlens_company_dimension_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    comp = stages.company_dimension(companies, mapping, options)
    (
        comp.write.mode("overwrite")
        .option("path", path)
        .bucketBy(n, "permalink")
        .sortBy("permalink")
        .saveAsTable(table)
    )
    return spark.table(table)


def enrich_rounds(
    rounds: DataFrame, company_dimension: DataFrame, options: AnalysisOptions = DEFAULT
) -> DataFrame:
    """Clean arriving lines and join them to the stored company dimension: master rows."""
    inv = stages.clean_investments(rounds, options)
    extra = [c for c in company_dimension.columns if c not in ("src_order", "permalink")]
    dim = company_dimension.select(F.col("permalink").alias("_company_key"), *extra)
    joined = inv.join(dim, inv["company_permalink"] == dim["_company_key"], "inner")
    return joined.select(*stages.MASTER_COLUMNS)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB, not in the executors' heap.

    An executor then needs a fixed amount of memory for it, however many keys there are.
    A query that resumes keeps the kind of store that its checkpoint was begun with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def start_master(
    rounds: DataFrame,
    company_dimension: DataFrame,
    output_path: str,
    checkpoint: str,
    options: AnalysisOptions = DEFAULT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append enriched rows to a Parquet table; the file sink commits each batch once."""
    df = enrich_rounds(rounds, company_dimension, options)
    q = _writer(df, checkpoint, available_now).format("parquet").outputMode("append").start(output_path)
    return _finish(q, wait)


def venture_totals(
    master_rows: DataFrame, keys: list[str], round_type: str = "venture", drop_null_country: bool = True
) -> DataFrame:
    df = master_rows.where(F.col("funding_round_type") == round_type)
    if drop_null_country:
        df = df.where(F.col("country_code").isNotNull())
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("investment_count"),
        F.sum("raised_amount_usd").alias("raised_amount_usd"),
        (F.sum("raised_amount_usd") / 1e6).alias("raised_amount_usd_million"),
    )


def start_totals(
    rounds: DataFrame,
    company_dimension: DataFrame,
    keys: list[str],
    store: TableStore,
    checkpoint: str,
    drop_null_country: bool = True,
    options: AnalysisOptions = DEFAULT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Running venture count and total per ``keys``, published as table ``totals`` after every batch."""
    totals = venture_totals(
        enrich_rounds(rounds, company_dimension, options), keys, drop_null_country=drop_null_country
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A complete-mode batch holds every group, so a replayed one publishes the same table again.
        store.replace("totals", batch, batch_id)

    q = _writer(totals, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()
    return _finish(q, wait)


def start_round_dedupe(
    rounds: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Add the first line of every round id to the table ``rounds``; later lines with a seen id are dropped.

    The state store remembers every id seen, across batches and restarts, on disk.
    Within one batch the line with the smallest src_order wins.
    """
    columns = rounds.columns
    line = F.struct("src_order", *[c for c in columns if c != "src_order"])
    # All lines of a batch have the same time, also when it is replayed. An id is new if it has no earlier one.
    seen = (
        rounds.withColumn("_at", F.current_timestamp())
        .groupBy(F.col("funding_round_permalink").alias("_id"))
        .agg(F.min(line).alias("_line"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        if not store.has(batch_id):
            with store.new_version(batch_id) as version:
                new = batch.where("_first = _last").select("_line.*").select(*columns)
                new.write.parquet(version.path("rounds"))

    with state_on_disk(rounds.sparkSession):
        q = _writer(seen, checkpoint, available_now).outputMode("update").foreachBatch(add).start()
    return _finish(q, wait)


QUARANTINE_COLUMNS = [
    "src_order", "company_permalink", "funding_round_permalink", "funding_round_type",
    "raised_amount_usd", "raw_amount", "quarantined",
]


def route_amounts(rounds: DataFrame, options: AnalysisOptions = DEFAULT) -> DataFrame:
    """Cleaned lines with ``quarantined`` and, for those, the raw amount text."""
    bad = is_unparsable_amount("raised_amount_usd")
    cleaned = rounds.withColumns(
        {
            "quarantined": bad,
            "raw_amount": F.when(bad, F.col("raised_amount_usd")),
            "company_permalink": normalize_key(
                "company_permalink", options.strip_slashes, options.whitespace
            ),
            "funding_round_type": normalize_round_type("funding_round_type", options.whitespace),
            "raised_amount_usd": parse_amount("raised_amount_usd"),
        }
    )
    return cleaned.select(*QUARANTINE_COLUMNS)


def start_amount_quarantine(
    rounds: DataFrame,
    store: TableStore,
    checkpoint: str,
    options: AnalysisOptions = DEFAULT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Clean arriving lines; those with unreadable amounts go to the table ``quarantine``, the rest to ``rounds``.

    Both tables of a batch are published together, and once.
    """
    routed = route_amounts(rounds, options)

    def add(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            return
        batch.persist()
        try:
            with store.new_version(batch_id) as version:
                batch.where("quarantined").write.parquet(version.path("quarantine"))
                batch.where("not quarantined").write.parquet(version.path("rounds"))
        finally:
            batch.unpersist()

    q = _writer(routed, checkpoint, available_now).foreachBatch(add).start()
    return _finish(q, wait)


def start_investable_companies(
    rounds: DataFrame,
    company_dimension: DataFrame,
    store: TableStore,
    checkpoint: str,
    options: AnalysisOptions = DEFAULT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the flagship answer current in the table ``answer``.

    The state is the funding cube (one row per round type, country and sector); after
    each batch the flagship is derived from the complete cube and replaces the
    published answer.
    """
    cube = flagship.funding_cube(enrich_rounds(rounds, company_dimension, options), options)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace("answer", flagship.investable_companies_from_cube(batch, options), batch_id)

    q = _writer(cube, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()
    return _finish(q, wait)
