"""The operators applied to the tables of a folder.

``documents`` has doc_id, text, lang and source, ``labels`` has doc_id and toxic,
``embeddings`` has vec_id and embedding. Every job covers its whole table.
Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.embedding_dedup import near_duplicate_vectors
from fundlens.llm.fill_middle import fill_in_middle, with_restored_text
from fundlens.llm.language_id import fit_language_model, predict_languages
from fundlens.llm.mixing import mix_sources, word_count
from fundlens.llm.packing import pack_documents
from fundlens.llm.periodic_runs import find_periodic_runs
from fundlens.llm.sharding import shard_documents
from fundlens.llm.simhash import simhash_groups
from fundlens.llm.substring_dedup import remove_repeated_passages
from fundlens.llm.suffix_repeats import remove_repeated_bytes
from fundlens.llm.token_counts import token_counts
from fundlens.llm.topk_search import top_k_inner_products
from fundlens.llm.toxicity import fit_severity_model, predict_severity
from fundlens.sources.tables import read_table

TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding, at a cosine of 0.9 or more, and whether it is kept.

    The first of each group is kept, and so is every row without an id.
    """
    groups = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit of 1024 tokens."""
    counts = token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).drop("kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents takes no part in learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of the toxic language of every document, and whether to reject it."""
    docs = read_table(spark, data_dir, "documents")
    return predict_severity(docs, fit_severity_model(docs, read_table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources at weights 1, 2, 3, repeating, takes from each document, and the shards they go to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    size = word_count("text")
    return mix_sources(docs).select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.size("shards")).alias("taken"), "shards"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False).drop("ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of those within 4 bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    return top_k_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged to fill in its middle, with digests of the output and the restored text."""
    outputs = with_restored_text(fill_in_middle(read_table(spark, data_dir, "documents")))
    return outputs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 24 with nearly the same number of bytes, and its slot there."""
    dealt = shard_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=24)
    return dealt.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document of ``docs``, and digests of all runs and of the text without them."""
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
