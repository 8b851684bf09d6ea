"""Turn raw documents into packed training sequences.

Five stages follow one another. Each reads what the one before has written and
works on all of it; all but the last return the columns of ``documents``.

1. toxicity: documents with toxic language go.
2. simhash_dedup: of each group of near duplicates the one with the smallest id stays.
3. substring_dedup: passages of 50 words that an earlier document has are cut out.
4. source_mixing: smaller sources are repeated, up to three times; no document is lost.
5. packing: documents are tokenized and packed into sequences of 4096 tokens.

Rows with a NULL doc_id or text pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.jobs import tokenizer_file
from fundlens.llm.mixing import mix_sources, shuffled_copies, tempered_targets
from fundlens.llm.packing import pack_documents
from fundlens.llm.simhash import simhash_groups
from fundlens.llm.substring_dedup import remove_repeated_passages
from fundlens.llm.toxicity import fit_severity_model, predict_severity
from fundlens.sources.tables import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, as learned from the table ``labels``."""
    model = fit_severity_model(docs, read_table(spark, sf_dir, "labels"))
    toxic = predict_severity(docs, model).where("toxic").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of SimHash fingerprints within 4 bits; a repeated row stays once."""
    others = simhash_groups(docs, shingle=4, max_bits=4).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    # Only rows whose id comes again have to be compared.
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = kept.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(repeated)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those with nothing else go."""
    kept = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    size = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("rest.n_chars"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": size}
    return kept.select(*[own.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of smaller sources repeated, in shuffled shards."""
    rows = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return shuffled_copies(mix_sources(rows, tempered_targets)).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their place in the sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
