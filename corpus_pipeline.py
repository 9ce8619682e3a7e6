"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir). It gets all documents
that the stage before it kept, and its result is written to the shared folder
before the next stage reads it. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import exact_index, order_minhash, queries, source_mixing, toxicity_chain, vector_packing
from eventide.llm.tables import documents, stored
from eventide.llm.tokenizing import tokenizer_file


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the classifier chain rejects."""
    chain = queries.toxicity_chain_of(spark, docs, tables_dir)
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # no name of these meets one of the new columns
    scored = toxicity_chain.score_toxicity(numbered, chain, text=f"c{docs.columns.index('text')}")
    return scored.where("not rejected").select(*numbered.columns).toDF(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return exact_index.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return order_minhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into pieces and place them in sequences of 1024 tokens."""
    return vector_packing.pack_documents(docs, tokenizer_file(queries.VOCABULARY), remembered=100_000)


STAGES = [("toxicity", without_toxic), ("exact dedup", without_copies), ("near dedup", without_near_copies),
          ("mix sources", mixed), ("pack", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
