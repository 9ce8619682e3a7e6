"""The text operators with production parameters over the tables of a folder.

Each job reads `<tables_dir>/documents.parquet` (doc_id, text, lang, source,
n_chars) or the table it names, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (chunk_dedup, embedding_neighbours, exact_index, fill_in_middle, importance_resampling, ngram_backoff, order_minhash,
                          pii_surrogates, source_mixing, suffix_repeats, token_files, toxicity_chain, vector_packing)
from eventide.llm.tables import documents
from eventide.llm.tokenizing import tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
#: Labels that the toxicity chain predicts, in order.
CATEGORIES = ("quality", "toxic")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all `embeddings` with a cosine of at least 0.9."""
    return embedding_neighbours.linked_embeddings(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backoff score of each document under the counts of all others."""
    return ngram_backoff.score_documents(documents(spark, tables_dir))


def toxicity_chain_of(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity_chain.Chain:
    return toxicity_chain.train_chain(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"), CATEGORIES)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document: doc_id, a probability for each category, and whether it is rejected."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return toxicity_chain.score_toxicity(docs, toxicity_chain_of(spark, docs, tables_dir)).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return order_minhash.near_duplicate_groups(documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources mixed in proportion to their size to the power 0.7."""
    return source_mixing.mix_sources(documents(spark, tables_dir))


def bit_packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and describe each as read back."""
    return token_files.token_files_digest(documents(spark, tables_dir), tokenizer_file(VOCABULARY))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact copies of each document."""
    return exact_index.exact_groups(documents(spark, tables_dir))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a long passage that repeats in the corpus."""
    return chunk_dedup.repeated_passages(documents(spark, tables_dir))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "change-me") -> DataFrame:
    """All documents with personal data replaced under a secret key."""
    return pii_surrogates.replace_personal_data(documents(spark, tables_dir), key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return vector_packing.pack_documents(documents(spark, tables_dir), tokenizer_file(VOCABULARY))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the strings of 50 bytes that documents with smaller ids hold, as counts and a digest."""
    docs = documents(spark, tables_dir)
    left = suffix_repeats.without_repeated_strings(docs, suffix_repeats.repeated_spans(docs))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged for filling in the middle, as digests of the new text and of the text restored from it."""
    new = fill_in_middle.fill_in_middle(documents(spark, tables_dir).select("doc_id", "text"))
    return new.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of `benchmark`."""
    return importance_resampling.draw_like_target(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
