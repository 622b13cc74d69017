"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages
but the last return unmodified rows of the documents table. See each stage's operator for how it handles nulls,
empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqrec.llm import queries
from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.exact_dedup import drop_exact_duplicates
from seqrec.llm.jaccard_join import drop_near_duplicates
from seqrec.llm.mixing import get_mixed_documents
from seqrec.llm.quality import filter_by_quality
from seqrec.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects. If there are no labels, keep all documents."""
    return filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to match the source weights. Texts with no words are dropped."""
    return get_mixed_documents(docs, queries.build_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of a packed sequence, with its token ids. Every copy of a document is packed."""
    return queries.get_pieces_with_checksums(queries.build_training_sequences(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("jaccard_join", dedup_near),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
